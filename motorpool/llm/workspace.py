"""Scratch space for corpus operators, whose intermediate tables are as large as the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from motorpool.scratch import scratch_scope
from motorpool.session import enable_skew_join_optimization

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a :func:`~motorpool.scratch.scratch_scope` with skew handling and shuffle cleanup."""
    enable_skew_join_optimization(spark)
    with releasing_shuffles(spark), scratch_scope(spark) as save_result:
        yield save_result


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each step's shuffle files when it finishes, instead of at the next garbage collection.

    Intended for steps that materialize a table on shared storage. Their shuffle files are never
    read again, even if an executor is lost.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
