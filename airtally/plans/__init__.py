"""Predefined jobs: functions of `(spark, data_dir)` that read a data directory and return a DataFrame.

Jobs that write data use a new directory. If a job takes a storage directory instead, its tables persist across runs,
and streaming queries resume from their checkpoints there.

Each module has a matching `_sql` module with equivalent DuckDB queries, which the tests use as a reference.
"""
