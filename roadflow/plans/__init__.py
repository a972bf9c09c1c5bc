"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries that run a job do so in a new scratch directory and return the job's stored output, so the
dataset is never modified. Where a query can be expressed in SQL, a ``<QUERY_NAME>_SQL`` constant
next to it holds the equivalent DuckDB query, and the tests compare the two results.
"""
