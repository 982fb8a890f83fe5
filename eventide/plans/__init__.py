"""Batch jobs. Each job is a function over DataFrames plus a ``*_job(spark, base_dir)``
form that reads the raw tables under ``base_dir`` with their declared schemas."""
