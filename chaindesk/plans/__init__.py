"""Runnable jobs, grouped by subject.

A job takes a Spark session and the input table directory, and returns a DataFrame. A job that writes tables also takes
``out_dir`` and is idempotent: rerunning it on the same directory writes no duplicates. Without ``out_dir`` it writes to
a new directory under ``spark.checkpoint.dir``.

The ``.sql`` file next to a job is its DuckDB reference query, which the tests compare the job's output against.
"""
