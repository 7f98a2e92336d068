"""Data sources: Parquet datasets and keyed message topics."""
