"""Batch jobs, organized into one package per domain.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``output_dir``, plus ``run_id`` if the output is stored per run. Unless documented otherwise, a job
reads all extracts and does not deduplicate rows.

Most jobs have an accompanying ``<job>.sql``, a simple reference implementation for DuckDB. The
tests validate each job against it; see :mod:`beatbook.plain_sql`.
"""
