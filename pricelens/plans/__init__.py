"""Batch jobs. Each takes a SparkSession and the directory of the input tables and returns a DataFrame.

Jobs that write output also take ``output_dir``. If it is omitted, they write to a scratch directory
that exists for the lifetime of the Spark application.
"""
