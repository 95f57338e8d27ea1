"""Readers and writers for branch data in Parquet folders, databases and delimited text."""
