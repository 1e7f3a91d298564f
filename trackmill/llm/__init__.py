"""Operators that turn a raw corpus into training data for language models.

Each module implements one Spark job over DataFrames. The array routines that run inside Spark tasks
are in `kernels`. Nothing else in the library depends on this package.

Operators that add columns preserve all input rows and columns, except that an output column
overwrites any input column with the same name.
"""
