"""Structured Streaming jobs that incrementally update the tables in a store.

Each job takes a streaming DataFrame and a store, and returns the running query. By default it
processes all available data and stops; with ``every`` it keeps running at that trigger interval.
When restarted on the same store, it resumes from its checkpoint with exactly-once semantics.
"""
