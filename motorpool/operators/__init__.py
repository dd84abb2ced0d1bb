"""Domain-independent distributed operators that take and return DataFrames.

Each operator assumes that its input may be heavily skewed, and documents how it avoids
processing all rows of a hot key in a single task.
"""
