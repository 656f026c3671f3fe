"""Batch jobs that move data: feed ingest, manual ingest, daily rollover, compaction, upsert."""
