"""Readers and writers: Parquet tables, published snapshots, CSV backups and SQL databases."""
