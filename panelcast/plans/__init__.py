"""Batch jobs.

A job takes ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet`` per input table, and returns
a DataFrame. Jobs that write files also take ``output_dir``, which defaults to a temporary directory that
lasts for the lifetime of the Spark application. Each ``*_sql`` module holds DuckDB reference queries for the
corresponding jobs, which the tests use to verify job output.
"""
