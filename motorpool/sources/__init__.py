"""Data sources and sinks for the jobs."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from motorpool.scratch import new_folder
from motorpool.session import enable_skew_join_optimization
from motorpool.sources.database import Database
from motorpool.sources.store import Patch, Store, open_source
from motorpool.sources.tables import Export, Tables

__all__ = [
    "Database",
    "Export",
    "Patch",
    "Source",
    "Store",
    "Tables",
    "open_store",
    "open_tables",
]

# The input to every job: an export or store directory, `database:<name>` for a database in the
# session's catalog, or DataFrames.
Source = str | os.PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve ``source`` to its tables and enable skew join optimization on the session."""
    enable_skew_join_optimization(spark)
    return (
        source if isinstance(source, Tables) else open_source(spark, os.fspath(source))
    )


def open_store(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> Store:
    """Open the store that a job writes to.

    If ``store_dir`` is given, open the store there with ``source`` as its base tables. Otherwise,
    a ``source`` that is already a store is updated in place, and any other source gets a new
    store in the shared directory.
    """
    tables = open_tables(spark, source)
    if store_dir is not None:
        return Store(spark, os.fspath(store_dir), base=tables)
    if isinstance(tables, Store):
        return tables
    return Store(spark, new_folder(spark, "store"), base=tables)
