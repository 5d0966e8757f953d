"""Analyses and jobs, each exposed as a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a store or a directory of ``<table>.parquet`` files. It is read-only: jobs that
write use a temporary store. A query ``name`` has a matching ``NAME_SQL`` constant whenever DuckDB
SQL can express the same result. This reference SQL is written for clarity rather than scale, and
the tests compare the query's output against it.
"""
