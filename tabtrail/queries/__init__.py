"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``NAME.parquet``. Queries that write tables or models use
a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in plain SQL, reference SQL
(DuckDB dialect) is defined next to the query and the tests check that their results match.
"""
