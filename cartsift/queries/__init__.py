"""Predefined queries over a dataset folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its output to a new folder under ``spark.checkpoint.dir``.
Where a result can be specified exactly, a ``.sql`` file of the same name next to the query provides
a DuckDB reference implementation, and the tests compare the two.
"""
