"""Readers and writers: CSV data sets, raw text lines and parquet tables."""
