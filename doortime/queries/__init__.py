"""Predefined queries. Each takes a SparkSession and the directory of the order tables and returns a DataFrame.

Queries that write files also accept an ``output_dir``, which defaults to a new scratch directory. Queries that train
models use the 'brief' experiment. Each ``x_sql`` module holds DuckDB SQL reference implementations of queries in
module ``x``, for use in tests.
"""
