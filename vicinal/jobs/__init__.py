"""Built-in jobs that run on a directory of Parquet tables.

Each job takes ``(spark, sf_dir)`` and returns a DataFrame. Jobs that write data also accept
``output``, a directory that must not already exist; by default they write to the application's
scratch directory. Each job module has a matching ``*_sql`` module with equivalent DuckDB
queries, which the tests use as reference results.
"""
