"""Helpers for processing DataFrame rows in Python as size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motorpool.session import set_default, shuffle_partitions

Batches = Iterator[pa.RecordBatch]

# Tasks allocate several 64-bit values per byte of a batch, so Spark's 64 MB default is too large.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20
_OUTPUT_BATCH_ROWS = 10_000


def limit_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one."""
    set_default(spark, _BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` on small batches, releasing memory per task because workers are reused."""

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    limit_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values as arguments and flatten the results.

    Intended for whole-document processing, where the per-row call overhead is negligible.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            yield from _rows_to_batches(
                chain.from_iterable(starmap(func, _batch_to_tuples(batch))),
                arrow_schema,
            )

    return map_batches(df, apply, schema)


def flat_map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Column,
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group by ``key_cols``, call ``func(key, rows)`` on each group and flatten the results.

    Rows omit the key columns and are streamed in ``order``, so a task only holds in memory what
    ``func`` retains.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_groups(batches: Batches) -> Iterator[tuple]:
        input_rows = chain.from_iterable(map(_batch_to_tuples, batches))
        for key, group in groupby(input_rows, lambda row: row[: len(key_cols)]):
            yield from func(key, (row[len(key_cols) :] for row in group))

    value_cols = [name for name in df.columns if name not in key_cols]
    grouped = (
        df.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, order)
        .select(*key_cols, *value_cols)
    )
    return map_batches(
        grouped,
        lambda batches: _rows_to_batches(apply_to_groups(batches), arrow_schema),
        schema,
    )


def _batch_to_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _rows_to_batches(rows: Iterator[tuple], arrow_schema: pa.Schema) -> Batches:
    while chunk := list(islice(rows, _OUTPUT_BATCH_ROWS)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), arrow_schema.types)), schema=arrow_schema
        )


def map_whole_groups(
    df: DataFrame, key_col: str, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Repartition by the integer column ``key_col`` and pass ``func`` batches of complete groups.

    This avoids ``applyInArrow``, which would make one call for each of millions of tiny groups.
    The caller is responsible for bounding the group size.
    """

    def rebatch(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            keys = batch[key_col].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                pending and pending[-1][key_col][0].as_py() != keys[0]
            ):
                yield pa.concat_batches([*pending, batch[:last_group_start]])
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield pa.concat_batches(pending)

    partitioned = df.repartition(
        shuffle_partitions(df.sparkSession), key_col
    ).sortWithinPartitions(key_col)
    return map_batches(partitioned, lambda batches: func(rebatch(batches)), schema)


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null ``texts`` and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
