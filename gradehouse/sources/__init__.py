"""Readers and writers for Parquet tables, drop folders, snapshots and databases."""
