"""Predefined queries over a directory of input tables.

Each query takes a SparkSession and that directory and returns a DataFrame. Queries that write
results also take ``output_dir``, and those that depend on the study period take ``years``. A
constant ending in ``_SQL`` is the DuckDB equivalent of the preceding query with default arguments;
the tests check that both return the same result.
"""
