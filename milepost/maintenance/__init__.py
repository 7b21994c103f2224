"""Data lake maintenance: data deliveries, census releases, backfills and compaction."""
