"""Reconcile actual and expected tables, matching columns by position with null-safe equality."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.functions import ColumnOrName
from motorpool.operators.joins import in_list
from motorpool.operators.ranking import with_position
from motorpool.session import run_concurrently

# Number of hash buckets. Only buckets with mismatched checksums are compared row by row.
_NUM_BUCKETS = 1 << 14


def fingerprint(rows: DataFrame) -> str:
    """Return an order-independent checksum of a table's rows."""
    sums = rows.agg(
        *(F.sum(_row_hash(rows, seed).cast("decimal(20)")) for seed in (1, 2))
    ).first()
    return "".join(f"{int(total or 0) % 2**64:016x}" for total in sums)


def _row_hash(rows: DataFrame, seed: int) -> Column:
    """Hash each row with its null positions, including nested ones, as Spark's hash skips nulls."""
    nested_json = (F.to_json(name) for name, dtype in rows.dtypes if "<" in dtype)
    return F.xxhash64(
        F.lit(seed), *map(F.isnull, rows.columns), *nested_json, *rows.columns
    )


def _positional_column_names(actual: DataFrame, expected: DataFrame) -> list[str]:
    if len(actual.columns) != len(expected.columns):
        raise ValueError(f"cannot compare {actual.columns} with {expected.columns}")
    return [f"c{index}" for index in range(len(actual.columns))]


def _with_verdict(counts: DataFrame, content_mismatch_sql: str) -> DataFrame:
    # A row count mismatch takes precedence over a content mismatch.
    verdict_sql = f"""CASE
        WHEN n_actual != n_expected THEN 'Mismatch length'
        WHEN {content_mismatch_sql} THEN 'Mismatch body'
        ELSE 'Correct' END"""
    return counts.withColumn("verdict", F.expr(verdict_sql))


def compare_unordered(
    actual: DataFrame, expected: DataFrame, n_buckets: int = _NUM_BUCKETS
) -> DataFrame:
    """Compare the row counts and distinct rows of two tables and return a one-row summary.

    ``only_actual`` and ``only_expected`` count the distinct rows missing from the other side.
    Duplicates only affect the row counts ``n_actual`` and ``n_expected``.

    The first scan sums each side's row hashes into ``n_buckets`` buckets, which bounds its shuffle
    and result size. The second scan shuffles only the rows in buckets with mismatched checksums.
    """
    columns = _positional_column_names(actual, expected)
    combined = actual.toDF(*columns).withColumn("is_actual", F.lit(True))
    combined = combined.union(
        expected.toDF(*columns).withColumn("is_actual", F.lit(False))
    )
    values = combined.drop("is_actual")
    combined = combined.withColumn(
        "bucket", F.pmod(_row_hash(values, 0), F.lit(n_buckets))
    )
    signed_hash = _row_hash(values, 1).cast("decimal(20)") * F.expr(
        "IF(is_actual, 1Y, -1Y)"
    )
    count_exprs = [
        F.expr("count_if(is_actual) n_actual"),
        F.expr("count_if(NOT is_actual) n_expected"),
    ]
    buckets = combined.groupBy("bucket").agg(
        *count_exprs, F.sum(signed_hash).alias("balance")
    )
    n_actual, n_expected, mismatched_buckets = buckets.selectExpr(
        "sum(n_actual)",
        "sum(n_expected)",
        "collect_list(IF(balance = 0 AND n_actual = n_expected, NULL, bucket))",
    ).collect()[0]
    candidates = combined.where(
        in_list("bucket", mismatched_buckets) if mismatched_buckets else "false"
    )
    per_row = candidates.groupBy(*columns).agg(*count_exprs)
    counts = per_row.selectExpr(
        f"{n_actual or 0}L AS n_actual",
        f"{n_expected or 0}L AS n_expected",
        "count_if(n_expected = 0) AS only_actual",
        "count_if(n_actual = 0) AS only_expected",
    )
    return _with_verdict(counts, "only_actual + only_expected > 0")


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether the tables are equal according to :func:`compare_unordered`."""
    return compare_unordered(left, right).first()["verdict"] == "Correct"


def compare_ordered(
    actual: DataFrame,
    expected: DataFrame,
    actual_order: Sequence[ColumnOrName],
    expected_order: Sequence[ColumnOrName],
) -> DataFrame:
    """Sort two tables, compare them by row position and return a one-row summary.

    ``n_different`` counts the positions where the rows differ or exist on only one side.
    ``first_different`` is the first such position (1-based).
    """
    columns = _positional_column_names(actual, expected)
    left, right = run_concurrently(
        actual.sparkSession,
        [
            partial(with_position, actual, actual_order, "_pos"),
            partial(with_position, expected, expected_order, "_pos"),
        ],
    )
    left = left.toDF(*columns, "pos").select("pos", F.struct(*columns).alias("actual"))
    right = right.toDF(*columns, "pos").select(
        "pos", F.struct(*columns).alias("expected")
    )
    counts = left.join(right, "pos", "full").selectExpr(
        "count(actual) AS n_actual",
        "count(expected) AS n_expected",
        "count_if(actual IS DISTINCT FROM expected) AS n_different",
        "min(pos) FILTER (WHERE actual IS DISTINCT FROM expected) AS first_different",
    )
    return _with_verdict(counts, "n_different > 0")
