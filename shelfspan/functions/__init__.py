"""Expressions and small helpers that use only built-in Spark SQL functions."""
