"""Predefined jobs. Each takes ``(spark, data_dir)``, reads its tables from ``data_dir`` and returns a DataFrame.

A job that writes also takes a ``target`` directory, by default a new one under ``spark.checkpoint.dir``, and
returns the written data. The ``<job>.sql`` file next to a job holds the equivalent DuckDB query.
"""
