"""Predefined queries that run with the default settings.

Each takes a SparkSession and a directory of Parquet tables named after their layouts (e.g.
``ledger_notes.parquet``, plus ``inbox_files.parquet``) and returns one DataFrame. If the result is a job output,
the whole job runs and publishes to a scratch folder; call the job directly to keep its outputs.

``sql`` contains the equivalent DuckDB queries, which the tests use as reference implementations.
"""
