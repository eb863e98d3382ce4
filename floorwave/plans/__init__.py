"""Job entry points. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
The ``sql`` directory holds reference queries for most jobs, which the tests run on DuckDB to compare results.
"""
