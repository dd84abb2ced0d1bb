"""Exact deduplication that keeps hot keys (very frequent texts) out of the shuffle.

A Misra-Gries sketch finds candidate heavy hitters among the digests. These are counted exactly and
the ID to keep for each is broadcast, so their duplicates are resolved map-side. Only the remaining
digests are shuffled, and the sketch guarantees that none of them can cause severe partition skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorpool.llm.text import ascii_lower, text_or_empty
from motorpool.scratch import materialize
from motorpool.session import shuffle_partitions

_MAX_COUNTERS = 1_000_000
_MERGE_TASKS = 64


def mark_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs``.

    Texts are duplicates if they are identical after lowercasing A-Z, with null treated as empty.
    The largest ``doc_id`` in each group is kept, and null IDs rank last. Repeated rows each count
    towards ``group_size`` and get the same ``kept`` flag. Texts are hashed in full regardless of
    length, and other columns are ignored.

    Args:
        counters: The sketch size, which also limits the number of broadcast rows. The default is
            large enough that no shuffled group exceeds the average partition size.
    """
    digests, hot_keys = _compute_digests_and_hot_keys(docs, counters)
    hot_rows = digests.join(hot_keys, "text_sha256")
    by_digest = Window.partitionBy("text_sha256")
    cold_rows = digests.join(hot_keys, "text_sha256", "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(by_digest),
            "group_size": F.count("*").over(by_digest),
        }
    )
    return hot_rows.unionByName(cold_rows).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return exactly one full row per text, from those :func:`mark_exact_duplicates` keeps."""
    _, hot_keys = _compute_digests_and_hot_keys(docs, counters)
    rows = docs.select("doc_id", _text_digest(), F.struct("*").alias("row"))
    pruned = rows.join(hot_keys, "text_sha256", "left").where(
        "doc_id <=> nvl(keep_id, doc_id)"
    )
    row_num = F.row_number().over(
        Window.partitionBy("text_sha256").orderBy(F.desc("doc_id"))
    )
    return pruned.withColumn("place", row_num).where("place = 1").select("row.*")


def find_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` candidate heavy hitters from the ``text_sha256`` column.

    The result includes every digest that accounts for at least 7/counters of the rows.

    Spark's ``approx_top_k`` is a mergeable Misra-Gries sketch: when a task runs out of counters,
    all of them are decremented and those at zero are evicted. Sketches are merged in two stages,
    so no single task has to merge all of them.
    """
    return (
        digests.withColumn("merger", F.spark_partition_id() % _MERGE_TASKS)
        .groupBy("merger")
        .agg(F.expr(f"approx_top_k_accumulate(text_sha256, {counters}) AS summary"))
        .groupBy(F.lit(True))  # Unlike a global aggregate, this handles empty input.
        .agg(F.expr(f"approx_top_k_combine(summary, {counters}) AS summary"))
        .selectExpr(
            f"explode(approx_top_k_estimate(summary, {counters}).item) AS text_sha256"
        )
    )


def _text_digest() -> Column:
    return F.sha2(ascii_lower(text_or_empty()), 256).alias("text_sha256")


def _compute_digests_and_hot_keys(
    docs: DataFrame, counters: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return per-row digests and a broadcast table of ``keep_id`` and ``group_size`` per hot key.

    The sketch is approximate, so its candidates are verified with an exact count.
    """
    counters = counters or min(
        max(1024, 8 * shuffle_partitions(docs.sparkSession)), _MAX_COUNTERS
    )
    digests = materialize(docs.select("doc_id", _text_digest()))
    candidates = F.broadcast(materialize(find_frequent_digests(digests, counters)))
    hot_keys = (
        digests.join(candidates, "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    return digests, F.broadcast(materialize(hot_keys))
