"""As-of joins and sessionization for timestamped events with potentially skewed keys."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorpool.operators.joins import union_by_name

# Time bucket width. Each key's events are sorted per bucket, in a single task.
_SLOT_SECONDS = 600


def with_next_event(
    probes: DataFrame, events: DataFrame, key_col: str, time_col: str, tiebreak_col: str
) -> DataFrame:
    """Add ``next_event``: the time and tiebreaker of the key's first event at or after each probe.

    This is a forward as-of join. Each probe is matched against the distinct timestamps in its time
    bucket, falling back to the key's first event in a later bucket. This avoids sorting all of a
    key's events in one task, and each probe matches at most one event.
    """
    combined = union_by_name(
        [
            probes.select(key_col, time_col),
            events.select(key_col, time_col, F.col(tiebreak_col).alias("_event")),
        ]
    )
    timestamps = combined.groupBy(key_col, time_col).agg(
        F.min("_event").alias(tiebreak_col)
    )
    timestamps = timestamps.select(
        key_col,
        time_col,
        F.floor(F.unix_seconds(time_col) / _SLOT_SECONDS).alias("_slot"),
        F.when(F.isnotnull(tiebreak_col), F.struct(time_col, tiebreak_col)).alias(
            "_event"
        ),
    )
    later_buckets_window = Window.partitionBy(key_col).orderBy(F.desc("_slot"))
    later_buckets_window = later_buckets_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    fallback_events = (
        timestamps.groupBy(key_col, "_slot")
        .agg(F.min("_event").alias("_event"))
        .select(
            key_col,
            "_slot",
            F.min("_event").over(later_buckets_window).alias("_carried"),
        )
    )
    bucket_window = Window.partitionBy(key_col, "_slot").orderBy(F.desc(time_col))
    next_events = timestamps.join(fallback_events, [key_col, "_slot"]).select(
        key_col,
        time_col,
        F.coalesce(F.min("_event").over(bucket_window), "_carried").alias("next_event"),
    )
    return probes.join(next_events, [key_col, time_col])


def merge_bursts(bursts: DataFrame, key_cols: list[str], gap: timedelta) -> DataFrame:
    """Merge bursts with the same key that are less than ``gap`` apart.

    A burst is a row with ``first_at``, ``last_at`` and ``n_events``, and may be a single event.
    Bursts that start in the same time bucket of width ``gap`` always merge, so they are
    pre-aggregated before the shuffle, leaving at most one row per key and bucket to sort.
    """
    gap_micros = gap // timedelta(microseconds=1)
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_events").alias("n_events"),
    ]
    start_micros = F.unix_micros("first_at")
    buckets = bursts.groupBy(
        *key_cols, start_micros - F.pmod(start_micros, F.lit(gap_micros))
    ).agg(*agg_exprs)
    key_window = Window.partitionBy(*key_cols).orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "_opens", start_micros - F.unix_micros(prev_max_end) >= gap_micros
    )
    numbered = flagged.withColumn("_burst", F.count_if("_opens").over(key_window))
    return numbered.groupBy(*key_cols, "_burst").agg(*agg_exprs).drop("_burst")
