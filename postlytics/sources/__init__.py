"""Data sources and sinks: topics, Parquet tables, relational tables and shared scratch space."""
