"""Runnable queries and jobs.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds the
landed feed tables as ``<name>.parquet``, and returns a DataFrame.  Where a
query has a SQL statement of what it returns, the statement sits beside it as
a ``*_SQL`` constant written for DuckDB over the same tables.
"""
