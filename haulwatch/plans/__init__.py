"""Predefined queries over a directory of the hub's tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that run a
job write to a new directory under ``spark.checkpoint.dir`` and return the stored output; call the
job directly to choose the output path. The accompanying ``*_sql`` modules hold independent DuckDB
reference queries that the tests compare against.
"""
