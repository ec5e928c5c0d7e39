"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new workspace
under ``spark.checkpoint.dir``. A ``*_SQL`` constant next to a query holds the equivalent
DuckDB SQL; the tests compare the two results.
"""
