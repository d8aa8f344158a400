"""Idempotent batch jobs for table repair, compaction and retention."""
