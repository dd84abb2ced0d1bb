"""Join and union helpers for cases where the standard DataFrame operations scale poorly."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.session import task_rows


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_row_count(rows: DataFrame, n_rows: int, *key_cols: str) -> DataFrame:
    """Repartition an estimated ``n_rows`` by key, targeting ``spark.motorpool.taskRows`` per task.

    Spark sizes tasks by compressed bytes, a poor predictor of the memory needed to sort or group
    narrow rows. Input that fits in one task is returned unchanged.
    """
    spark = rows.sparkSession
    n_tasks = math.ceil(n_rows / task_rows(spark))
    if n_tasks <= 1:
        return rows
    return rows.repartition(
        max(n_tasks, spark.sparkContext.defaultParallelism), *key_cols
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a summary aggregated by the same, potentially skewed, join key.

    Spark would run the final aggregation and the join in one stage, which prevents skew join
    optimization. Rebalancing the summary adds a stage boundary. AQE then sees its actual size and
    either broadcasts it if it is small or splits the skewed partitions of ``rows``.
    """
    return rows.join(summary.hint("rebalance"), on, how)


def skew_safe_semi_join(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Semi-join on keys that may be skewed on both sides. Spark can only split the left side."""
    return join_summary(
        left, right.select(join_keys).distinct(), join_keys, "left_semi"
    )


def in_range_of(rows: DataFrame, column: str) -> Column:
    """Build a min/max predicate on ``column`` from ``rows``. Unlike a join, it pushes down to scans."""
    return F.col(column).between(*rows.agg(F.min(column), F.max(column)).first())


def in_list(column: str, values: Collection[int | str]) -> Column:
    """Build an ``isin`` predicate without a JVM call per value. ``values`` must be non-empty."""
    literals = (
        f"string(X'{v.encode().hex()}')" if isinstance(v, str) else f"{v}L"
        for v in values
    )
    return F.expr(f"{column} IN ({', '.join(literals)})")


def not_in(rows: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Filter rows by ``column NOT IN (values)``, with SQL null semantics.

    No row passes if ``values`` contains a null, and a null passes only if ``values`` is empty.
    Spark's built-in ``NOT IN`` broadcasts ``values`` regardless of size; this uses a regular
    anti-join and two scalar subqueries.
    """
    values = values.select(column)
    is_empty = ~values.exists()
    has_no_nulls = ~values.where(F.isnull(column)).exists()
    unmatched = rows.join(values, column, "left_anti").select(rows.columns)
    return unmatched.where(is_empty | (has_no_nulls & F.isnotnull(column)))
