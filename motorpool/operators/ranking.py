"""Global row numbers, running totals and ranks that avoid a single-partition bottleneck.

All ranks use the "max" method for ties: a row's rank is the number of rows whose value is greater
than or equal to its own. For example, the values 9, 9, 7 have ranks 2, 2, 3.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorpool.functions import ColumnOrName
from motorpool.scratch import checkpoint, materialize


def with_position(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str = "pos"
) -> DataFrame:
    """Sort rows by ``order`` and add a global row number starting at 1.

    Rows are range-partitioned and numbered within each partition, then offset by the sizes of the
    preceding partitions. The checkpoint fixes the partition bounds, which come from sampling.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    # One row per shuffle partition, which bounds both this window and the broadcast.
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("size"), F.max("_id").alias("last_id"))
        .selectExpr("_range", "sum(size) OVER (ORDER BY _range) - last_id AS _shift")
    )
    position = F.expr("_id + _shift").alias(name)
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *rows.columns, position
    )


def with_running_total(
    rows: DataFrame, value_col: str, group_col: str, order: Sequence[str]
) -> DataFrame:
    """Add the ``running_total`` of ``value_col`` per non-null ``group_col``, in a unique ``order``.

    A large group spans several range partitions, each offset by the total of the preceding ones.
    ``rows`` is read twice, so pass a materialized table.
    """
    repartitioned = rows.repartitionByRange(group_col, *order)
    ranges = materialize(repartitioned.withColumn("_range", F.spark_partition_id()))
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one group per partition continues from an earlier one, which bounds the broadcast.
    offsets = materialize(
        ranges.groupBy(group_col, "_range")
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            group_col, "_range", F.sum("_sum").over(preceding_window).alias("_carried")
        )
        .where("_carried IS NOT NULL")
    )
    local_total = F.sum(value_col).over(
        Window.partitionBy(group_col, "_range").orderBy(*order)
    )
    running_total = (local_total + F.coalesce("_carried", F.lit(0))).alias(
        "running_total"
    )
    with_offsets = ranges.join(F.broadcast(offsets), [group_col, "_range"], "left")
    return with_offsets.select(*rows.columns, running_total)


def with_global_rank(
    rows: DataFrame, value_col: str, tiebreak_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Rank all rows by a non-null ``value_col`` in descending order.

    Adds ``rank``; ``tier``, the dense rank; and ``pos``, the row number with ties ordered by
    ``tiebreak_cols``.
    """
    numbered = with_position(rows, [F.desc(value_col), *tiebreak_cols])
    value_ranks = numbered.groupBy(value_col).agg(F.max("pos").alias("rank"))
    value_ranks = with_position(value_ranks, ["rank"], "tier")
    return numbered.join(value_ranks, value_col).select(
        *rows.columns, "rank", "tier", "pos"
    )


def rank_within(value_col: str, group_cols: Sequence[str] = ()) -> Column:
    """Return the rank as a window expression. Use only for groups known to be small."""
    return (
        F.count("*")
        .over(Window.partitionBy(*group_cols).orderBy(F.desc(value_col)))
        .cast("int")
    )


def top_ranked(
    rows: DataFrame, value_col: str, n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's rows with ``rank <= n``, dropping ties that straddle the cutoff.

    The top ``n + 1`` rows give an exact result, since any row tied with the last of them has a rank
    greater than ``n``. Spark applies the limit on both sides of the shuffle, so large groups are safe.
    """
    n_candidates = max(n, 0) + 1
    if group_cols:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(F.desc(value_col))
        )
        candidates = (
            rows.withColumn("_place", row_number)
            .where(F.col("_place") <= n_candidates)
            .drop("_place")
        )
    else:
        candidates = rows.orderBy(F.desc(value_col)).limit(n_candidates)
    return candidates.withColumn("rank", rank_within(value_col, group_cols)).where(
        F.col("rank") <= n
    )
