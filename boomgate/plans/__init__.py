"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Report queries derive their layers from the input on the fly. Job queries run the job against a new
warehouse in the session's shared scratch directory and return the data it wrote.

A ``NAME_SQL`` constant next to a query ``name`` is its reference implementation in DuckDB SQL, written
independently of the Spark code. The tests compare the two results.
"""
