"""Shared helpers for operators that remove duplicate windows from texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.llm.text import text_as_utf8
from motorpool.llm.workspace import releasing_shuffles
from motorpool.operators.ranking import with_position
from motorpool.scratch import materialize_by
from motorpool.session import shuffle_partitions

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

Span = tuple[int, int]


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return the ``bytes`` of each distinct row with a non-null id, bucketed for joins on the id.

    The output ``doc_id`` is unique and preserves the order of ``own_id``, the row's original id.
    Full texts are shuffled only once, unless an original id has multiple distinct texts.
    """
    n_buckets = shuffle_partitions(docs.sparkSession)
    with_id = docs.where("doc_id IS NOT NULL").select(
        "doc_id", text_as_utf8().alias("bytes")
    )
    distinct = (
        with_id.repartition(n_buckets, "doc_id")
        .groupBy("doc_id", F.xxhash64("bytes").alias("text_hash"))
        .agg(F.max("bytes").alias("bytes"), F.max("doc_id").alias("own_id"))
    )
    with releasing_shuffles(docs.sparkSession):
        texts = materialize_by(distinct, "doc_id", n_buckets)
        if texts.groupBy("doc_id").count().agg(F.max("count")).first()[0] not in (
            None,
            1,
        ):
            key_cols = ["own_id", "text_hash"]
            new_ids = with_position(texts.select(key_cols), key_cols, "doc_id")
            texts = materialize_by(
                texts.drop("doc_id").join(new_ids, key_cols), "doc_id", n_buckets
            )
    return texts.select("doc_id", "bytes", "own_id")


def with_runs(docs: DataFrame, texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return ``doc_id, bytes, runs`` for all ``texts`` and for the null-id rows of ``docs``.

    A run is ``n_windows`` consecutive windows from ``start``, so the size of each collected list
    is bounded by the text length.
    """
    doc_runs = runs.groupBy("doc_id").agg(
        F.expr("collect_list(array(start, n_windows)) AS runs")
    )
    with_id = texts.join(doc_runs, "doc_id", "left").selectExpr(
        "own_id AS doc_id", "bytes", "runs"
    )
    without_id = docs.where("doc_id IS NULL").select(
        "doc_id", text_as_utf8().alias("bytes")
    )
    return with_id.unionByName(without_id, allowMissingColumns=True)


def covered_spans(runs: Iterable[Sequence[int]] | None, window: int) -> list[Span]:
    """Return the sorted spans covered by ``runs``, merging overlapping and adjacent windows."""
    spans = []
    for start, n_windows in sorted(runs or ()):
        end = start + n_windows - 1 + window
        if spans and start <= spans[-1][1]:
            start, prev_end = spans.pop()
            end = max(end, prev_end)
        spans.append((start, end))
    return spans


def slices_outside_spans(items: Sequence, spans: Iterable[Span]) -> Iterator[Sequence]:
    """Yield the slices of ``items`` before, between and after ``spans``, which must be sorted."""
    pos = 0
    for start, end in spans:
        yield items[pos:start]
        pos = end
    yield items[pos:]
