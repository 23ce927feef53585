"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Each `<name>_sql` module is a DuckDB SQL reference implementation; the tests compare the two.
"""
