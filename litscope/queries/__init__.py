"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Inputs are never modified: jobs write to a new directory under ``spark.checkpoint.dir``, working on
a copy of the history if needed. Each ``*_SQL`` constant is a DuckDB reference implementation of its
query over views of the same tables, and the tests compare the two results.
"""
