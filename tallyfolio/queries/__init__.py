"""Predefined queries over a directory of input tables.

Each query is a function that takes ``(spark, data_dir)`` plus keyword options and returns a DataFrame. Queries that
write tables accept an ``output`` directory, which defaults to a scratch directory scoped to the Spark application.

Most queries have a ``.sql`` file with an equivalent DuckDB implementation; the tests compare the two results.
"""
