"""Event-time monitoring of the request feed, based on ``sent_at``.

Requests are deduplicated but not validated. Results are written immediately and updated when late
data arrives. There is no watermark, so arbitrarily late requests are included, at the cost of one
state key per request. State is kept on disk in RocksDB unless the session sets its own state store.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motorpool.operators.joins import skew_safe_semi_join
from motorpool.operators.timelines import merge_bursts, with_next_event
from motorpool.session import enable_rocksdb_state_store
from motorpool.sources import Store
from motorpool.streaming.feeds import for_each_batch
from motorpool.streaming.revisions import VersionedTable

REQUEST_COUNTS = "request_counts"
_MESSAGES = "rental_messages"
_MATCHES = VersionedTable("rental_times", ("handover_seq",))
_BURSTS = VersionedTable("request_bursts", ("kind", "bid"))


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()


def _deduplicate_timed_requests(requests: DataFrame, *columns: str) -> DataFrame:
    enable_rocksdb_state_store(requests.sparkSession)
    events = requests.where("sent_at IS NOT NULL").select(
        "seq", "sent_at", "kind", *columns
    )
    # Deduplicate map-side first: streaming deduplication shuffles every duplicate, so a heavily
    # repeated request would create a hot partition.
    events = events.mapInArrow(_deduplicate_within_batches, events.schema)
    return events.dropDuplicates(["seq", "sent_at"])


def count_requests(
    requests: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert the request count and maximum ``seq`` per UTC hour and kind into ``request_counts``."""
    counts = (
        _deduplicate_timed_requests(requests)
        .groupBy(F.window("sent_at", "1 hour"), "kind")
        .agg(F.count("*").alias("n_requests"), F.max("seq").alias("last_seq"))
        .selectExpr("window.start AS hour_start", "kind", "n_requests", "last_seq")
    )

    def upsert_counts(updated_counts: DataFrame, batch_id: int) -> None:
        if store.holds(REQUEST_COUNTS):
            unchanged = store[REQUEST_COUNTS].join(
                updated_counts, ["hour_start", "kind"], "left_anti"
            )
            updated_counts = unchanged.unionByName(updated_counts)
        store.commit(
            replace={REQUEST_COUNTS: updated_counts}, job=REQUEST_COUNTS, batch=batch_id
        )

    return for_each_batch(counts, store, REQUEST_COUNTS, upsert_counts, every)


def match_returns(
    requests: DataFrame,
    store: Store,
    max_gap: timedelta = timedelta(hours=720),
    every: str | None = None,
) -> StreamingQuery:
    """Match each handover message to the next return for the same booking within ``max_gap``.

    Messages may arrive out of order. Each micro-batch reprocesses only the stored messages for its
    bookings that fall within ``max_gap`` of its time range. See :func:`rental_times` for the result.
    """
    max_gap_us = max_gap // timedelta(microseconds=1)
    events = requests.where("kind IN ('handover', 'return_car') AND bid IS NOT NULL")
    events = _deduplicate_timed_requests(events, "bid")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sent_at_us = F.unix_micros("sent_at")
        earliest, latest = (
            batch_df.agg(F.min(sent_at_us), F.max(sent_at_us)).fillna(0).first()
        )
        messages = batch_df
        if store.holds(_MESSAGES):
            bounds_sql = f"timestamp_micros({earliest - max_gap_us}) AND timestamp_micros({latest + max_gap_us})"
            stored_messages = store[_MESSAGES].where(f"sent_at BETWEEN {bounds_sql}")
            messages = batch_df.unionByName(
                skew_safe_semi_join(stored_messages, batch_df, ["bid"])
            )
        handovers = messages.where(
            (F.col("kind") == "handover") & (sent_at_us <= latest)
        )
        returns = messages.where("kind = 'return_car'")
        elapsed_sql = "unix_micros(next_event.sent_at) - unix_micros(sent_at)"
        matches = (
            with_next_event(handovers, returns, "bid", "sent_at", "seq")
            .withColumn(
                "next_event",
                F.expr(f"IF({elapsed_sql} <= {max_gap_us}, next_event, NULL)"),
            )
            .selectExpr(
                "seq AS handover_seq",
                "bid",
                "sent_at AS handed_at",
                "next_event.seq AS return_seq",
                "next_event.sent_at AS returned_at",
                f"({elapsed_sql}) DIV 60000000 AS minutes_out",
            )
        )
        _MATCHES.revise(store, matches, batch_id, also_append={_MESSAGES: batch_df})

    return for_each_batch(events, store, _MATCHES.name, process_batch, every)


def rental_times(store: Store) -> DataFrame:
    """Return each handover with its matching return and duration in whole minutes, or nulls if none."""
    return _MATCHES.current(store)


def detect_retries(
    requests: DataFrame,
    store: Store,
    gap: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize requests by kind and booking into bursts of events less than ``gap`` apart.

    Only the aggregated bursts are stored, not the individual requests. A late request can extend a
    burst or merge two. See :func:`get_retry_bursts` for the result.
    """
    events = _deduplicate_timed_requests(
        requests.where("bid IS NOT NULL"), "bid"
    ).selectExpr(
        *_BURSTS.key, "sent_at AS first_at", "sent_at AS last_at", "1L AS n_events"
    )

    def process_batch(bursts: DataFrame, batch_id: int) -> None:
        if store.holds(_BURSTS.name):
            bursts = bursts.unionByName(_BURSTS.current(store, touched=bursts))
        _BURSTS.revise(store, merge_bursts(bursts, list(_BURSTS.key), gap), batch_id)

    return for_each_batch(events, store, _BURSTS.name, process_batch, every)


def get_retry_bursts(store: Store) -> DataFrame:
    """Return bursts of two or more requests, which indicate a rental desk retrying an operation."""
    return (
        _BURSTS.current(store)
        .where("n_events > 1")
        .withColumnRenamed("n_events", "n_requests")
    )
