"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

They apply the operators and jobs to the tables defined in `sources.tables`. Queries that write output
use a new database or folder under `spark.checkpoint.dir` and never write to the data folder.
"""
