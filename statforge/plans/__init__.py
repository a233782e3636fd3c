"""End-to-end jobs over named parquet tables in a data folder.

Each public job takes ``(spark, data_dir)`` and returns a DataFrame; jobs
that write tables take an output folder too.
"""
