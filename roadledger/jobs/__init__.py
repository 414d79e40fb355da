"""Runnable jobs: each reads the warehouse tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``. Module-level ``*_SQL`` constants next
to a job state the same result in plain SQL over the same tables (written
for DuckDB, naive form on purpose), and the tests compare the two.
"""
