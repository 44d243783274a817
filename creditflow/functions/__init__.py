"""Column-level functions: timestamps, numeric helpers and score banding.

Every function maps Columns to a Column built from Spark's own expressions,
so it stays inside whole-stage code generation and works in lambdas too.
"""
