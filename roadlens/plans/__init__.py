"""Jobs that read, compute and publish: refresh, backfill, incremental
refresh, batch landing, compaction and curated reading tables."""
