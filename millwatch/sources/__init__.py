"""Data sources and sinks: Parquet tables, message logs and relational databases."""
