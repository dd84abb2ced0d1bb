"""Entry points that run the streaming jobs on a directory of Parquet files.

Each returns its output table after processing all available files in ``feed_dir``. With ``every``
it runs until stopped, and the table can be read from the store in the meantime.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from motorpool.admission.journal import verdicts
from motorpool.functions.dates import Period
from motorpool.sources import Source, open_store
from motorpool.streaming import monitors
from motorpool.streaming.admission import start_admission_stream
from motorpool.streaming.feeds import read_feed
from motorpool.streaming.revenue import get_revenue_table_name, track_revenue


def stream_admit(
    spark: SparkSession,
    source: Source,
    feed_dir: str,
    store_dir: str,
    kinds: Sequence[str] | None = None,
    every: str | None = None,
) -> DataFrame:
    """Admit requests as they arrive, optionally filtered to ``kinds``."""
    store = open_store(spark, source, store_dir)
    start_admission_stream(
        read_feed(spark, feed_dir), store, kinds, every=every
    ).awaitTermination()
    return verdicts(store, kinds).select("seq", "kind", "accepted", "reason")


def stream_location_revenue(
    spark: SparkSession,
    source: Source,
    feed_dir: str,
    store_dir: str,
    period: Period,
    every: str | None = None,
) -> DataFrame:
    """Update each location's net revenue for a period as assignments arrive."""
    store = open_store(spark, source, store_dir)
    assigns = read_feed(spark, feed_dir, "assigns")
    track_revenue(assigns, store, period, every=every).awaitTermination()
    return store[get_revenue_table_name(period)]


def stream_request_counts(
    spark: SparkSession,
    source: Source,
    feed_dir: str,
    store_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Count requests by kind in hourly event-time windows."""
    store = open_store(spark, source, store_dir)
    requests = read_feed(spark, feed_dir)
    monitors.count_requests(requests, store, every=every).awaitTermination()
    return store[monitors.REQUEST_COUNTS]


def stream_rental_times(
    spark: SparkSession,
    source: Source,
    feed_dir: str,
    store_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Match handover and return messages to measure rental durations and find unreturned cars."""
    store = open_store(spark, source, store_dir)
    requests = read_feed(spark, feed_dir)
    monitors.match_returns(requests, store, every=every).awaitTermination()
    return monitors.rental_times(store)


def stream_retry_bursts(
    spark: SparkSession,
    source: Source,
    feed_dir: str,
    store_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Detect rental desks repeatedly retrying the same kind of request for a booking."""
    store = open_store(spark, source, store_dir)
    requests = read_feed(spark, feed_dir)
    monitors.detect_retries(requests, store, every=every).awaitTermination()
    return monitors.get_retry_bursts(store)
