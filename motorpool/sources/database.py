"""The rental tables in Spark's catalog, bucketed so that joins on the booking ID need no shuffle.

Nearly every job joins bookings to their assignments, handovers, returns or hires. Those are the
five largest tables, and shuffling them dominates a report's cost. Bucketing and sorting them by
``bid`` replaces that with a single shuffle at write time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from motorpool.schema import BOOKINGS, DECLARED_COLUMNS, TABLES
from motorpool.session import run_concurrently
from motorpool.sources.tables import Tables

DATABASE_PREFIX = "database:"


class Database(Tables):
    """Read-only tables in a database of the session's catalog."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        super().__init__(spark)
        self.name = name
        self.address = DATABASE_PREFIX + name

    def _read(self, name: str) -> DataFrame:
        qualified_name = f"{self.name}.{name}"
        if name not in TABLES and not self.spark.catalog.tableExists(qualified_name):
            return super()._read(name)
        return self.spark.table(qualified_name).select(*DECLARED_COLUMNS[name])


def write_database(
    tables: Tables, name: str, location: str, n_buckets: int
) -> Database:
    """Copy the eleven rental tables into a new database at ``location``.

    Args:
        n_buckets: One task reads each bucket, so aim for a few hundred megabytes of bookings each.
    """
    spark = tables.spark
    spark.sql("CREATE DATABASE IDENTIFIER(?) LOCATION ?", [name, location])
    write_actions = []
    for table in TABLES.values():
        writer = tables[table.name].write
        if table.key == BOOKINGS.key:
            one_file_per_bucket_df = tables[table.name].repartition(n_buckets, "bid")
            writer = one_file_per_bucket_df.write.bucketBy(n_buckets, "bid").sortBy(
                "bid"
            )
        write_actions.append(
            partial(writer.saveAsTable, f"{name}.{table.name}", "parquet")
        )
    run_concurrently(spark, write_actions)
    return Database(spark, name)
