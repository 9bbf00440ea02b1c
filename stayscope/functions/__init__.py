"""Business rules as Spark SQL expressions.

Each function takes column names (or SQL expressions) and returns a SQL string. SQL strings are the
only representation accepted by DataFrames (``selectExpr``, ``where``), persisted views and saved
models alike, so each rule is defined once for all three.
"""
