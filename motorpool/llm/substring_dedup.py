"""Cross-document passage deduplication using difference-cover anchors.

Only short windows starting at covered positions (anchors) are hashed, about a fifth of the total.
When two documents share a full window, the cover guarantees an anchor at the same offset in both
copies. The match is then extended word by word against the anchor's first occurrence, its leader.

Two later occurrences may also match each other where both differ from the leader. The windows that
extension leaves unresolved around them are grouped by digest, which avoids pairwise comparison.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from motorpool.llm.batches import flat_map_rows
from motorpool.llm.difference_cover import DifferenceCover
from motorpool.llm.spans import (
    SPANS_SCHEMA,
    Span,
    covered_spans,
    slices_outside_spans,
    texts_by_id,
    with_runs,
)
from motorpool.llm.workspace import workspace
from motorpool.operators.joins import join_summary
from motorpool.scratch import materialize

# Leader texts are shuffled as excerpts of about this many words, never in full.
_EXCERPT_WORDS = 128
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Returns ``doc_id, n_words``, the maximal removed ``spans`` as word offsets and the remaining
    ``text``, whose words keep their trailing whitespace. Repeats within a document are ignored,
    and null text is treated as empty. Texts are never truncated. Duplicate rows count as one
    document; different texts sharing an id are separate documents, ordered by hash. Rows with a
    null id pass through unchanged, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    bucketed = texts_by_id(docs)
    texts = bucketed.drop("own_id")
    cover = DifferenceCover(2 * window // 3)
    with workspace(docs.sparkSession) as save_result:
        extended = materialize(
            _extend(texts, _find_seeds(texts, window, cover), window, cover)
        )
        runs = save_result(_resolve_open_windows(extended))

    def remove_spans(doc_id: int, text: bytes, runs: list | None) -> Iterator[tuple]:
        n_words = len(text.split())
        spans = covered_spans(runs, window)
        if spans:
            text = b"".join(
                chain.from_iterable(
                    slices_outside_spans(_WORD_AND_SPACE.findall(text), spans)
                )
            )
        yield doc_id, n_words, spans, text

    schema = f"doc_id bigint, n_words bigint, spans {SPANS_SCHEMA}, text binary"
    deduplicated = flat_map_rows(with_runs(docs, bucketed, runs), remove_spans, schema)
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _find_seeds(texts: DataFrame, window: int, cover: DifferenceCover) -> DataFrame:
    """Collect anchor matches as ``seeds``, grouped by document, ``leader`` and leader ``excerpt``.

    A seed holds the anchor's position in the document, its position in the leader, and a
    ``contested`` flag that is set if the anchor occurs more than twice.
    """
    anchor_len = window - cover.period + 1

    def hash_anchors(doc_id: int, text: bytes) -> Iterator[tuple]:
        words = text.split()
        if len(words) >= window:
            positions = cover.positions(len(words) - anchor_len + 1).tolist()
            hashes = [
                xxh3_64_intdigest(b" ".join(words[i : i + anchor_len])) >> 1
                for i in positions
            ]
            yield doc_id, positions, hashes

    with workspace(texts.sparkSession) as save_result:
        schema = "doc_id bigint, at array<int>, anchor array<bigint>"
        anchors = materialize(flat_map_rows(texts, hash_anchors, schema)).selectExpr(
            "doc_id", "inline(arrays_zip(at, anchor))"
        )
        flagged = anchors.groupBy("anchor").agg(
            F.expr("min(doc_id) < max(doc_id) AS shared")
        )
        shared = materialize(
            anchors.join(materialize(flagged.where("shared")), "anchor", "semi")
        )
        leaders = shared.groupBy("anchor").agg(
            F.expr("min(struct(doc_id, at)) AS first"),
            F.expr("count(*) > 2 AS contested"),
        )
        seeds = join_summary(shared, leaders, "anchor").where(
            "doc_id > first.doc_id OR (contested AND at > first.at)"
        )
        excerpt = F.expr(f"int(first.at DIV {_EXCERPT_WORDS}) AS excerpt")
        by_excerpt = seeds.groupBy("doc_id", F.expr("first.doc_id AS leader"), excerpt)
        seed_list = F.expr("collect_list(array(at, first.at, int(contested))) AS seeds")
        return save_result(by_excerpt.agg(seed_list))


def _extend(
    texts: DataFrame, seeds: DataFrame, window: int, cover: DifferenceCover
) -> DataFrame:
    """Return runs of windows that match a leader, plus unresolved windows with their ``digest``."""
    lookback = cover.period - 1

    def extract_excerpts(
        leader: int, text: bytes, excerpt_ids: list[int]
    ) -> Iterator[tuple]:
        words = text.split()
        for excerpt_id in excerpt_ids:
            start = max(excerpt_id * _EXCERPT_WORDS - lookback, 0)
            stop = (excerpt_id + 1) * _EXCERPT_WORDS - 1 + window
            yield leader, excerpt_id, start, b" ".join(words[start:stop])

    def extend_seeds(doc_id: int, text: bytes, excerpts: list[dict]) -> Iterator[tuple]:
        words = text.split()
        matched, contested = (bytearray(len(words) - window + 1) for _ in range(2))
        for excerpt in excerpts:
            leader_words = excerpt["words"].split()
            for pos, leader_pos, is_contested in excerpt["seeds"]:
                window_range = max(pos - lookback, 0), min(pos + 1, len(matched))
                if matched.find(0, *window_range) < 0:
                    continue
                if leader_words:
                    start, stop = _extend_match(
                        words, pos, leader_words, leader_pos - excerpt["start"]
                    )
                    _mark_range(matched, start, stop - window + 1)
                if is_contested:
                    _mark_range(contested, *window_range)
        for run in re.finditer(b"\1+", matched):
            yield doc_id, run.start(), len(run[0]), None
        for start in np.flatnonzero(np.greater(contested, matched)).tolist():
            content = b" ".join(words[start : start + window])
            yield doc_id, start, 1, blake2b(content, digest_size=16).digest()

    excerpt_ids = seeds.groupBy(F.col("leader").alias("doc_id")).agg(
        F.collect_set("excerpt")
    )
    schema = "leader bigint, excerpt int, start int, words binary"
    excerpts = materialize(
        flat_map_rows(texts.join(excerpt_ids, "doc_id"), extract_excerpts, schema)
    )
    # Use an empty excerpt to exclude self-matches. A document has no more seeds than anchors,
    # which bounds the size of its collected list.
    entry = F.expr("struct(if(leader < doc_id, words, X'') AS words, start, seeds)")
    doc_excerpts = (
        seeds.join(excerpts, ["leader", "excerpt"])
        .groupBy("doc_id")
        .agg(F.collect_list(entry))
    )
    schema = "doc_id bigint, start bigint, n_windows bigint, digest binary"
    return flat_map_rows(texts.join(doc_excerpts, "doc_id"), extend_seeds, schema)


def _extend_match(
    words: Sequence[bytes], pos: int, leader_words: Sequence[bytes], leader_pos: int
) -> Span:
    """Return the longest span around ``pos`` that matches the leader around ``leader_pos``."""
    shift = pos - leader_pos
    low = max(shift, 0)
    high = min(shift + len(leader_words), len(words))
    start = stop = pos
    while start > low and words[start - 1] == leader_words[start - 1 - shift]:
        start -= 1
    while stop < high and words[stop] == leader_words[stop - shift]:
        stop += 1
    return start, stop


def _mark_range(flags: bytearray, start: int, stop: int) -> None:
    if start < stop:
        flags[start:stop] = b"\1" * (stop - start)


def _resolve_open_windows(extended: DataFrame) -> DataFrame:
    """Return matched runs, plus unresolved windows whose digest occurs in an earlier document."""
    unresolved = extended.where("digest IS NOT NULL")
    shared_digests = (
        unresolved.groupBy("digest")
        .agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
        .where("earliest < latest")
    )
    duplicates = join_summary(unresolved, shared_digests, "digest").where(
        "doc_id > earliest"
    )
    run_cols = ["doc_id", "start", "n_windows"]
    return (
        extended.where("digest IS NULL")
        .select(run_cols)
        .union(duplicates.select(run_cols))
    )
