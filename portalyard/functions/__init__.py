"""Builders for scalar Spark SQL expressions.

Each function takes a SQL string, usually a column name, and returns a SQL string for ``selectExpr``, ``where`` or
``expr``. The expressions can therefore be nested in SQL lambdas, run in the JVM, and take a single JVM call to build
regardless of size. User-supplied values must be escaped with :func:`portalyard.functions.sql.literal`.
"""
