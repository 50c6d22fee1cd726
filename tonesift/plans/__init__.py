"""Named queries over a directory of input tables.

Each query takes a SparkSession and that directory and returns a DataFrame. Queries that write output
use a new directory under ``spark.checkpoint.dir``, then read the output back and return it.
"""
