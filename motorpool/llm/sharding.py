"""Split documents into contiguous shards of approximately equal byte size."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.llm.prefix_sums import PrefixSums
from motorpool.llm.text import text_or_empty
from motorpool.llm.workspace import workspace
from motorpool.scratch import materialize

# Per-record overhead in bytes: a 64-bit length field.
RECORD_OVERHEAD = 8


def record_size() -> Column:
    return F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    order: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (position within the shard) to every row of ``docs``.

    Rows are sorted by ``order`` and their cumulative size is split into ``n_shards`` equal ranges.
    Each row is assigned by its midpoint, so no shard deviates from its target size by more than the
    largest row. Slots are consecutive from 0. Very few or very large rows can leave shards empty.

    Nulls sort first. Ties are broken by a hash of the id and text, which also spreads skewed
    ``order`` values across tasks. Duplicate rows each get their own slot. Existing columns with
    the same names as the three new ones are overwritten.

    Args:
        order: Sort key. Defaults to ``doc_id``.
        size: Positive row size. Defaults to the text's UTF-8 byte length (0 if null) plus 8.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    order = F.col("doc_id") if order is None else order
    tiebreaker = F.xxhash64(
        F.lit(0), *(name for name in ("doc_id", "text") if name in docs.columns)
    )
    keyed_docs = docs.select(
        F.struct(order.alias("order"), tiebreaker.alias("tiebreak")).alias("key"),
        (record_size() if size is None else size).alias("size"),
        F.struct("*").alias("row"),
    )
    with workspace(docs.sparkSession) as persist:
        sizes = materialize(keyed_docs.drop("row"))
        sums = PrefixSums.measure(sizes)
        doubled_midpoint = "CAST(2 * size_before + size AS DECIMAL(20))"
        shard = F.expr(
            f"int({doubled_midpoint} * {n_shards} DIV {max(2 * sums.total_size, 1)})"
        )
        by_shard = sums.apply(sizes).groupBy(shard.alias("shard"))
        shard_offsets = persist(by_shard.agg(F.min("rows_before").alias("first_row")))

    # The offsets table has at most one row per shard, which bounds the broadcast size.
    sharded = (
        sums.apply(keyed_docs)
        .withColumn("shard", shard)
        .join(F.broadcast(shard_offsets), "shard")
    )
    row = (
        F.col("row")
        .withField("size", F.col("size"))
        .withField("shard", F.col("shard"))
        .withField("slot", F.expr("rows_before - first_row"))
    )
    return sharded.select(row.alias("row")).select("row.*")


def shard_in_storage_order(docs: DataFrame, n_shards: int) -> DataFrame:
    """Run :func:`assign_shards`, ordering rows by Parquet file number and row index.

    Input that is not read directly from Parquet files is first materialised in its current order.
    """
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        docs = materialize(docs)
    metadata = docs.metadataColumn("_metadata")
    name = metadata["file_name"]
    order = F.struct(
        F.length(name).alias("digits"), name.alias("file"), metadata["row_index"]
    )
    return assign_shards(docs, n_shards, order)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard to ``shard=<n>`` in a new ``folder``, with files numbered in slot order.

    Large shards are split across multiple tasks. Empty input produces an empty folder.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
