"""Predefined queries over a directory of source tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its output to
a new directory under ``spark.checkpoint.dir``. The ``sql`` directory contains equivalent plain SQL
queries, which the tests use as reference implementations.
"""
