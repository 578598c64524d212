"""Spark SQL expression builders for scalar transformations.

Each builder takes SQL expressions, usually column names, and returns a SQL expression. Expressions are strings so that
one definition serves both the DataFrame operators and the SQL views, which Spark re-resolves on every read.
Only :mod:`gavel.functions.canonical_json` is plain Python.
"""
