"""Jobs that move events: publish, ingest, export, recovery, compaction and archiving."""
