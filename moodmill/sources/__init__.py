"""Readers and writers: tables, corpus and CSV files, topics and review stores."""
