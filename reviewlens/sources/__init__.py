"""Readers and writers: review dumps, rating files, Parquet tables and exported results."""
