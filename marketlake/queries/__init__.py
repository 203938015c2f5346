"""Predefined queries that run every operator and job on a directory of raw Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write use a scratch
store under ``spark.checkpoint.dir``, so they show what a job would do without modifying a real
store. Each module has a companion ``<module>_sql.py`` that computes the same results in DuckDB
SQL, as an independent check.
"""
