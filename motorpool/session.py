"""Spark session settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

TASK_ROWS_SETTING = "spark.motorpool.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Without this, Spark does not split a skewed partition if that adds a shuffle to the next join or
# aggregation. Hot keys such as an airport branch or a corporate account justify the extra shuffle.
SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One batch of requests generates more classes than the default codegen cache size of 100, so
    # every micro-batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no class artifacts to a session. With isolation, executors request them from the
    # driver on every compilation, and sessions cannot share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session configured for the jobs."""
    options = {**_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("motorpool").config(map=options).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Let adaptive query execution optimize skewed joins even if that adds a shuffle."""
    set_default(spark, SKEW_JOIN_SETTING, "true")


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Default to the RocksDB state store, since streaming state can exceed the heap."""
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    set_default(spark, "spark.sql.streaming.stateStore.providerClass", provider)


def set_default(spark: SparkSession, key: str, value: str | int) -> None:
    """Set a config value unless it is already set on the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per task before an order-dependent step must split its input."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
