"""Predefined queries over a folder of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write results
also take ``output``, which defaults to a new folder under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL. The library never
runs that SQL; the tests use it as a reference implementation.
"""
