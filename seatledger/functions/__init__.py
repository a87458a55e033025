"""Scalar and aggregate SQL expression builders.

Each function takes Spark SQL expression strings and returns one, for use in ``selectExpr``, ``where`` and
``aggregate``. All of them compile to built-in expressions; nothing here runs Python on an executor.
"""
