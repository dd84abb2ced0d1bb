"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, SparkSession

from motorpool.filesystem import to_absolute_path, escape_glob, locate

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="motorpool-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/motorpool-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Store results materialized inside the block in a new directory that is deleted on exit.

    Yields a function that materializes a result in the outer scope, so that it survives cleanup.
    """
    outer_context = copy_context()
    scratch_dir = new_folder(spark, "scratch")
    token = _scope.set(scratch_dir)
    try:
        yield lambda rows: outer_context.copy().run(materialize, rows)
    finally:
        _scope.reset(token)
        fs, hadoop_path = locate(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage and gives the planner accurate size statistics. The table is deleted
    when the enclosing :func:`scratch_scope` exits, or on application exit if there is no scope.

    Args:
        spark: The session used to read the table back. Defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    with _table_folder(spark) as table_dir:
        rows.write.parquet(table_dir)
    return spark.read.schema(rows.schema).parquet(escape_glob(table_dir))


def measure(rows: DataFrame, *aggregates: Column) -> tuple:
    """Materialize ``rows`` and return the table followed by the values of ``aggregates``.

    An ``Observation`` would avoid the extra scan, but it makes the session unserializable, along
    with any ML model whose training summary references the session.
    """
    materialized_df = materialize(rows)
    return materialized_df, *materialized_df.agg(*aggregates).collect()[0]


def materialize_by(rows: DataFrame, join_key: str, n_buckets: int) -> DataFrame:
    """Materialize ``rows`` bucketed by ``join_key``, so that joins on it do not shuffle this side.

    The table is dropped from the catalog as soon as its bucketing metadata has been read.
    """
    spark = rows.sparkSession
    table_name = f"motorpool_scratch_{uuid.uuid4().hex}"
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = (
        rows.repartition(n_buckets, join_key)
        .write.bucketBy(n_buckets, join_key)
        .sortBy(join_key)
    )
    with _table_folder(spark) as table_dir:
        writer.saveAsTable(
            table_name, "parquet", path=to_absolute_path(spark, table_dir)
        )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def _table_folder(spark: SparkSession) -> Iterator[str]:
    scope_dir = _scope.get()
    table_dir = (
        f"{scope_dir}/{uuid.uuid4().hex}" if scope_dir else new_folder(spark, "scratch")
    )
    yield table_dir
    if scope_dir is None:
        fs, hadoop_path = locate(spark, table_dir)
        fs.deleteOnExit(hadoop_path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike :func:`materialize`, this preserves partitions and row order."""
    spark = rows.sparkSession
    checkpoint_dir = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()
