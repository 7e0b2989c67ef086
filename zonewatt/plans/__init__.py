"""Named queries over a directory of the standard Parquet tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a job
write its outputs to a scratch directory. Where a query can be expressed in SQL, the constant after
the function holds an independent DuckDB reference implementation, and the tests compare the two.
"""
