"""Batch jobs. Each takes a SparkSession and a table source, and returns a DataFrame.

Many jobs have an equivalent plain SQL query of the same name in the ``sql`` directory.
"""
