"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to scratch space. Each module has
a companion ``<module>_sql`` with reference DuckDB queries that produce the same results.
"""
