"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Plans that write output use a new directory under ``spark.checkpoint.dir``. Streaming plans run
until the input tables are fully consumed and return the persisted output.
"""
