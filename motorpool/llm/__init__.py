"""Prepare a text corpus for language model training: filter, deduplicate, mix and shard.

The operators take a DataFrame with ``doc_id`` (bigint) and ``text``; ``queries`` applies each
of them to a folder of tables. The rest of the library does not depend on this package.
"""
