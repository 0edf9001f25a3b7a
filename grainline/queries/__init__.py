"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir`` and return the written
output. The ``*_sql`` modules provide equivalent DuckDB SQL as a reference for the tests.
"""
