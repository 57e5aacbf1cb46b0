"""Column functions: splitting, tokenizing, digests, JSON fields and keys.

Each function maps Columns to a Column built from Spark's own expressions, so
it stays inside whole-stage code generation; none needs a Python UDF.
"""
