"""Predefined Spark jobs.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write tables
also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Time-dependent jobs take a ``run_time``.
"""
