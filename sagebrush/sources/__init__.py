"""Readers and writers: CSV packets, workbooks, JSON Lines, bulk-load text,
JDBC tables and stored Parquet targets."""
