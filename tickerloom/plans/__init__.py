"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job give it a new output path in the shared directory. The ``*_sql`` modules define equivalent
DuckDB queries, which the tests use for reference results.
"""
