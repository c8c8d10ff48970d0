"""Predefined queries, each taking a SparkSession and a folder of Parquet tables.

Each `<topic>_sql` module defines the equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
