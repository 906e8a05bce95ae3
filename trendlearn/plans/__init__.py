"""Job definitions. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that also write files accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference queries for the corresponding
jobs, and the tests compare their results.
"""
