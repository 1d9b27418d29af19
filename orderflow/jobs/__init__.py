"""Jobs that run to completion: publishing, serving, backfills, compaction and end-to-end runs."""
