"""Batch jobs and reports.

Each `(spark, data_dir)` function runs a job on a directory of input tables and returns its report.
Any output is written to a new directory in the shared workspace; the underlying function takes
explicit paths. Each `*_sql` module defines the equivalent DuckDB queries, for testing.
"""
