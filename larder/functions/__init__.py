"""Scalar expression builders.

These functions take and return Spark SQL expression strings, so they can be composed inside
``selectExpr`` and ``where``. Those named ``with_*`` add a column to a DataFrame instead.
"""
