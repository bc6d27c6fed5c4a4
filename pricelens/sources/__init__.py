"""Readers and writers: listing tables, JSON and CSV files, layered table storage."""
