"""Batch jobs. Each takes a SparkSession and an input data directory, and returns a DataFrame.

Jobs that write data accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``.sql`` file next to a job is its DuckDB reference query, and the
tests compare the two results.
"""
