"""Batch operators that transform review files into scored events."""
