"""Queries that run each job and report against a *dataset*: a folder with a Parquet snapshot of each stage.

Each query takes ``(spark, folder)``, runs its job with outputs in a new scratch directory, and returns the
result read back from those outputs. The snapshot is never modified, so queries can be used to test a
job on real data or to audit a running system. Most queries are paired with an equivalent DuckDB
statement, which the tests use to compute the expected result.
"""
