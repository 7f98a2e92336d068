"""Storage layer: Parquet tables and relational databases, with idempotent writes."""
