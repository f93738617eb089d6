"""Runnable jobs: each reads its input tables from a data folder, applies
the library's operators with the project's configured parameters and
returns the result as a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the Parquet
tables (``order_lines.parquet`` and so on). Jobs that also write output put
it in a new run folder under the session's ``spark.checkpoint.dir``.
"""
