"""Readers and writers: catalogue tables, CSV landing folders, Parquet output, result export."""
