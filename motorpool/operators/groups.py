"""Helpers for processing bounded-size groups in order in Python."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motorpool.operators.components import connected_components
from motorpool.operators.joins import join_summary
from motorpool.operators.ranking import with_position
from motorpool.scratch import materialize
from motorpool.session import shuffle_partitions, task_rows


def for_each_group(
    rows: DataFrame,
    group: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Run ``applyInArrow`` on each group, using the full number of shuffle partitions.

    Adaptive query execution (AQE) would otherwise coalesce partitions by byte size, which is a
    poor predictor of Python processing time.
    """
    repartitioned = rows.repartition(shuffle_partitions(rows.sparkSession), *group)
    return repartitioned.groupBy(*group).applyInArrow(function, schema)


def find_oversized_groups(
    rows: DataFrame, group: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the keys of groups with more than ``max_rows`` rows."""
    return rows.groupBy(*group).count().where(f"count > {max_rows}").drop("count")


def with_chunk(
    rows: DataFrame, group: Sequence[str], order: str, chunk_size: int
) -> DataFrame:
    """Add a zero-based ``chunk`` index that splits each group about every ``chunk_size`` rows.

    Chunks follow ``order``, and ties share a chunk. ``group`` and ``order`` must be non-null.
    """
    numbered = with_position(rows.select(*group, order), [*group, order])
    value_positions = numbered.groupBy(*group, order).agg(F.min("pos").alias("pos"))
    group_offsets = numbered.groupBy(*group).agg(F.min("pos").alias("_start"))
    chunks = join_summary(value_positions, group_offsets, list(group)).select(
        *group, order, F.expr(f"(pos - _start) DIV {chunk_size}").alias("chunk")
    )
    return rows.join(chunks, [*group, order])


def with_lane_and_chunk(edges: DataFrame) -> DataFrame:
    """Partition ordered requests into tasks, given edges from request ``seq`` to ``resource``.

    Requests that share resources, directly or transitively, get the same ``lane``, so lanes are
    independent. A lane's chunks are consecutive in ``seq`` and each fits in one task. Only lanes
    with a very large connected component have multiple chunks. ``edges`` is read several times,
    so pass a materialized table.
    """
    spark = edges.sparkSession
    max_rows = task_rows(spark)
    n_edges = edges.count()
    n_lanes = max(shuffle_partitions(spark), 4 * n_edges // max_rows)
    lanes = connected_components(edges, "seq", "resource").selectExpr(
        "seq", f"pmod(xxhash64(component), {n_lanes}) AS lane"
    )
    edges = materialize(edges.join(lanes, "seq"))
    if (
        n_edges <= max_rows
        or find_oversized_groups(edges, ["lane"], max_rows).isEmpty()
    ):
        return edges.selectExpr("*", "0L AS chunk")
    return materialize(with_chunk(edges, ["lane"], "seq", max_rows))
