"""Readers for text feeds, JSON lines, Parquet tables, the catalog and relational databases."""
