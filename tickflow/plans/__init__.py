"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each query reads its inputs from a directory of Parquet datasets and passes them to operators, jobs
or models. Any output is written to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules provide DuckDB reference queries, and the tests check that both give the same results.
"""
