"""Predefined queries for a single site. Each takes ``(spark, data_dir)`` and returns a flat DataFrame.

``data_dir`` contains the site's raw tables as ``<name>.parquet``. Queries that run a job write to scratch
paths under the session's checkpoint directory and return the job's stored output.
"""
