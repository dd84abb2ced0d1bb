"""Sources and sinks for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from motorpool.schema import ddl
from motorpool.scratch import materialize, scratch_scope
from motorpool.sources import Store


def read_feed(
    spark: SparkSession,
    folder: str,
    table: str = "requests",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files landing in ``folder``, oldest first, with the schema of ``table``."""
    reader = spark.readStream.schema(ddl(table))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def for_each_batch(
    stream: DataFrame,
    store: Store,
    job: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with the new or updated rows of each micro-batch and its batch ID.

    Spark replays a batch if the query stops between ``process_batch`` and the checkpoint. The
    replay is skipped if ``process_batch`` committed ``job`` and the batch ID to the store.

    Args:
        every: Trigger interval, such as ``"1 minute"``. If omitted, the query stops after
            processing all available data.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Stateful operators commit state as the batch is consumed, so consume replays too.
            materialized_df = materialize(batch_df, store.spark)
            if not store.has_done(job, batch_id):
                process_batch(materialized_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", store.checkpoint_folder(job))
        .trigger(**trigger)
        .start()
    )
