"""Batch jobs and reports.

Each module exposes its logic as DataFrame transformations, plus a ``(spark, data_dir)`` entry point
that runs it on a folder of tables. A ``.sql`` file next to a module contains the equivalent DuckDB
query; the tests check that both produce the same result.
"""
