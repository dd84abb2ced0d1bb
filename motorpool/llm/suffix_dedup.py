"""Exact byte-level substring deduplication using suffix arrays.

A single suffix array over the corpus would shuffle one row per byte. Instead, consecutive suffixes
are grouped into segments and partitioned by an anchor that equal windows always share. A segment
whose anchor occurs only once cannot contain a duplicate and is filtered out before the shuffle.
The rest are suffix-sorted within each task, which makes equal windows adjacent. Anchor hashes are
used only for partitioning; matches are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.llm.batches import (
    Batches,
    flat_map_rows,
    concat_text_bytes,
    map_batches,
    map_whole_groups,
)
from motorpool.llm.difference_cover import DifferenceCover
from motorpool.llm.minimizers import split_into_segments
from motorpool.llm.spans import (
    SPANS_SCHEMA,
    covered_spans,
    slices_outside_spans,
    texts_by_id,
    with_runs,
)
from motorpool.llm.suffix_array import find_adjacent_prefix_matches, sort_suffixes
from motorpool.llm.workspace import workspace
from motorpool.scratch import materialize

_SEGMENT_RUNS_SCHEMA = "id binary, start bigint, n_windows bigint"


def remove_repeated_bytes(
    docs: DataFrame, window: int = 200, group_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every repeated sequence of ``window`` bytes, including its first occurrence.

    Returns ``doc_id, n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes, which may end
    mid-character. Texts are UTF-8, and null is treated as empty. Matching windows may overlap or be
    in the same document, but never cross document boundaries. Texts are never truncated. Duplicate
    rows count as one document; different texts sharing an id are separate documents. Rows with a
    null id pass through unchanged, and other columns are ignored.

    Args:
        group_bytes: Maximum bytes of text that one anchor may send to a task. Larger groups are
            repartitioned by longer anchors, and finally by whole windows.
    """
    if window < 1:
        raise ValueError("a window needs at least one byte")
    texts = texts_by_id(docs)
    gram_sizes = sorted({max(window // 3, 1), window - window // 8, window})
    weighted = texts.selectExpr("doc_id AS id", "bytes", "1L AS copies")
    runs = _find_repeated_runs(
        weighted, window, gram_sizes, group_bytes
    ).withColumnRenamed("id", "doc_id")

    def remove_spans(doc_id: int, text: bytes, runs: list | None) -> Iterator[tuple]:
        spans = covered_spans(runs, window)
        yield doc_id, len(text), spans, b"".join(slices_outside_spans(text, spans))

    schema = f"doc_id bigint, n_bytes bigint, spans {SPANS_SCHEMA}, kept binary"
    return flat_map_rows(with_runs(docs, texts, runs), remove_spans, schema)


def _find_repeated_runs(
    texts: DataFrame, window: int, gram_sizes: Sequence[int], group_bytes: int
) -> DataFrame:
    """Return ``id, start, n_windows`` for duplicate windows in rows of ``id, bytes, copies``."""
    with workspace(texts.sparkSession) as save_result:
        digest = F.expr("unhex(sha2(bytes, 256))")
        occurrences = _duplicate_anchor_segments(texts, window, gram_sizes[0])
        distinct = occurrences.groupBy("anchor", "bytes").agg(
            F.sum("copies").alias("copies")
        )
        segments = materialize(distinct.withColumn("id", digest))

        bytes_per_anchor = segments.groupBy("anchor").agg(
            F.sum(F.length("bytes")).alias("load")
        )
        hot_anchors = materialize(bytes_per_anchor.where(f"load > {group_bytes}"))
        if len(gram_sizes) > 1 and not hot_anchors.isEmpty():
            skewed = segments.join(hot_anchors, "anchor", "left_semi").select(
                "id", "bytes", "copies"
            )
            runs = _find_duplicate_runs(
                segments.join(hot_anchors, "anchor", "left_anti"), window
            )
            runs = runs.unionByName(
                _merge_runs(
                    _find_repeated_runs(skewed, window, gram_sizes[1:], group_bytes)
                )
            )
        else:
            runs = _find_duplicate_runs(segments, window)

        locations = occurrences.select("id", "start", digest.alias("piece"))
        matches = locations.join(runs.toDF("piece", "offset", "n_windows"), "piece")
        return save_result(
            matches.selectExpr("id", "start + offset AS start", "n_windows")
        )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge the short runs of a re-split segment before they are joined to all its occurrences."""

    def merge(segment_id: bytes, runs: list) -> Iterator[tuple]:
        return (
            (segment_id, start, end - start) for start, end in covered_spans(runs, 1)
        )

    segment_runs = runs.groupBy("id").agg(
        F.expr("collect_list(array(start, n_windows))")
    )
    return flat_map_rows(segment_runs, merge, _SEGMENT_RUNS_SCHEMA)


def _duplicate_anchor_segments(
    texts: DataFrame, window: int, gram_size: int
) -> DataFrame:
    """Return ``id, start, anchor, bytes, copies`` for segments whose anchor is not unique."""
    id_field = f"id {dict(texts.dtypes)['id']}"

    def locate_segments(batches: Batches) -> Batches:
        for batch in batches:
            copies = batch["copies"].to_numpy()
            for segments in split_into_segments(
                *concat_text_bytes(batch["bytes"]), window, gram_size
            ):
                yield pa.record_batch(
                    {
                        "id": batch["id"].take(segments.text),
                        "start": segments.start,
                        "n_windows": segments.n_windows,
                        "anchor": segments.anchor,
                        "seen": copies[segments.text] + segments.recurs,
                    }
                )

    def extract_segments(
        text_id: int | bytes, text: bytes, copies: int, candidates: list
    ) -> Iterator[tuple]:
        for start, n_windows, anchor in sorted(candidates):
            yield text_id, start, anchor, text[
                start : start + n_windows - 1 + window
            ], copies

    with workspace(texts.sparkSession) as save_result:
        schema = (
            f"{id_field}, start bigint, n_windows bigint, anchor bigint, seen bigint"
        )
        locations = materialize(map_batches(texts, locate_segments, schema))
        anchor_counts = locations.groupBy("anchor").agg(F.sum("seen").alias("seen"))
        candidates = materialize(
            locations.join(
                materialize(anchor_counts.where("seen > 1")), "anchor", "left_semi"
            )
            .groupBy("id")
            .agg(F.expr("collect_list(array(start, n_windows, anchor)) AS wanted"))
        )
        schema = f"{id_field}, start bigint, anchor bigint, bytes binary, copies bigint"
        return save_result(
            flat_map_rows(texts.join(candidates, "id"), extract_segments, schema)
        )


def _find_duplicate_runs(pieces: DataFrame, window: int) -> DataFrame:
    find_runs = partial(map, partial(_find_runs_in_suffix_array, window=window))
    return map_whole_groups(pieces, "anchor", find_runs, _SEGMENT_RUNS_SCHEMA)


def _find_runs_in_suffix_array(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find runs of duplicate windows in a batch of segments.

    A window is a duplicate if it matches an adjacent suffix array entry or its segment has more
    than one copy.
    """
    text, offsets = concat_text_bytes(pieces["bytes"])
    n_windows = np.diff(offsets) - (window - 1)
    window_to_segment = np.repeat(np.arange(len(pieces)), n_windows)
    starts = np.arange(len(window_to_segment)) + (window - 1) * window_to_segment
    suffixes = sort_suffixes(text, starts, DifferenceCover())

    is_duplicate = np.zeros(len(text) + 1, bool)
    is_duplicate[starts] = pieces["copies"].to_numpy()[window_to_segment] > 1
    matches = find_adjacent_prefix_matches(text, suffixes, window)
    is_duplicate[suffixes[matches]] = is_duplicate[suffixes[matches + 1]] = True

    boundaries = np.union1d(
        np.flatnonzero(np.diff(is_duplicate, prepend=False)), offsets
    )
    is_run_start = is_duplicate[boundaries[:-1]]
    run_starts = boundaries[:-1][is_run_start]
    run_to_segment = np.searchsorted(offsets, run_starts, "right") - 1
    return pa.record_batch(
        {
            "id": pieces["id"].take(run_to_segment),
            "start": run_starts - offsets[run_to_segment],
            "n_windows": np.diff(boundaries)[is_run_start],
        }
    )
