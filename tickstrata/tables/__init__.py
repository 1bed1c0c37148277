"""Versioned Parquet tables: a minimal table format that supports upserts, history and compaction."""
