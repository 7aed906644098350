"""Runnable jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output take ``out``, the output directory. It defaults to a new directory under
``spark.checkpoint.dir``.
"""
