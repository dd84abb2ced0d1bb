"""Compute global prefix sums from the totals of a table's range partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorpool.session import shuffle_partitions

# Ranges are serialised as JSON, which truncates timestamps to milliseconds by default.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": f"{_TIMESTAMP_FORMAT}XXXXX",
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
}


@dataclass(frozen=True)
class PrefixSums:
    """The lower bound of each ``key`` range and the cumulative ``size`` preceding it.

    Ranges are computed once from these two columns and then embedded as literals, so wide rows
    are shuffled only once and task retries are deterministic.
    """

    ranges: Column
    n_ranges: int
    total_size: int

    @classmethod
    def measure(cls, sizes: DataFrame) -> PrefixSums:
        """Sum ``size`` in each range partition of ``key``. ``sizes`` is read twice."""
        n_ranges = shuffle_partitions(sizes.sparkSession)
        # One row per shuffle partition, which bounds the global window and the collected result.
        totals = (
            sizes.repartitionByRange(n_ranges, "key")
            .groupBy(F.spark_partition_id().alias("part"))
            .agg(
                F.min("key").alias("first"),
                F.sum("size").alias("size"),
                F.count("*").alias("n"),
            )
            .selectExpr(
                "*",
                "sum(size) OVER (ORDER BY part) - size AS size_before",
                "sum(n) OVER (ORDER BY part) - n AS rows_before",
            )
        )
        entry = F.struct("part", "first", "size_before", "rows_before")
        summary = totals.agg(
            F.sort_array(F.collect_list(entry)).alias("ranges"), F.sum("size")
        )
        ranges_json, total_size = summary.withColumn(
            "ranges", F.to_json("ranges", _LOSSLESS_TIMESTAMP_OPTIONS)
        ).first()
        ranges = F.from_json(
            F.lit(ranges_json),
            summary.schema["ranges"].dataType,
            _LOSSLESS_TIMESTAMP_OPTIONS,
        )
        return cls(ranges, n_ranges, total_size or 0)

    def apply(self, df: DataFrame, *tiebreakers: Column) -> DataFrame:
        """Add ``size_before`` and ``rows_before``, ordered by ``key`` and then ``size``.

        ``df`` must contain the same keys and sizes that were passed to :meth:`measure`.
        """
        window = (
            Window.partitionBy("part")
            .orderBy("key", "size", *tiebreakers)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        key_range = F.get(self.ranges, "part")
        sums = {
            "size_before": key_range["size_before"]
            + F.sum("size").over(window)
            - F.col("size"),
            "rows_before": key_range["rows_before"] + F.row_number().over(window) - 1,
        }
        return (
            df.withColumn("part", self._range_of(F.col("key")))
            .withColumns(sums)
            .drop("part")
        )

    def _range_of(self, key: Column) -> Column:
        """Binary search for the last range that begins at or before ``key``. Nulls sort first."""
        steps = F.lit([1 << bit for bit in reversed(range(self.n_ranges.bit_length()))])

        def advance(index: Column, step: Column) -> Column:
            can_advance = F.get(self.ranges, index + step)["first"] <= key
            return F.when(can_advance, index + step).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)
