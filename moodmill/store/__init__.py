"""Review store maintenance: backfill, repair, migration, compaction and republishing."""
