"""Predefined queries over a folder of input tables.

Each query takes a SparkSession and the folder path, and returns a DataFrame. Queries that persist
output write it to a new folder under ``spark.checkpoint.dir`` and return the data read back.
"""
