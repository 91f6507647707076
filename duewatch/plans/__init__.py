"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write output also take ``out_dir``. Each ``*_sql`` module holds DuckDB SQL reference
implementations of the corresponding jobs, which the tests use to verify their results.
"""
