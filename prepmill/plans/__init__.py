"""End-to-end jobs, and predefined queries that run them on a directory of Parquet tables."""
