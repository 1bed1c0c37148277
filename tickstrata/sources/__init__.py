"""Data sources and sinks: topics, Parquet streams, replays and scratch storage."""
