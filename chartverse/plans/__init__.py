"""Runnable reports and jobs. Each takes a SparkSession and the directory containing the input tables.

A report returns a DataFrame. A job also writes tables under `out_dir` (by default, a new directory under
`spark.checkpoint.dir`) and returns its main table, read back from storage.
"""
