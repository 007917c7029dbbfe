"""Built-in queries. Each takes a SparkSession and a directory of source tables and returns a DataFrame.

Queries that also write tables, models or reports accept ``out_dir``, which defaults to a new directory in the
shared scratch space.
"""
