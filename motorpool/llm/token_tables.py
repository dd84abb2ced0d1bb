"""Count the tokens in a corpus and sum token weights per document.

The vocabulary grows with the corpus, so only a bounded number of the most frequent short tokens is
broadcast. These cover nearly all of any text. The rest get their exact weights from a join.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.llm.batches import Batches, map_batches
from motorpool.llm.text import identity, identity_type, text_as_utf8
from motorpool.llm.workspace import workspace
from motorpool.scratch import materialize

MAX_BROADCAST_TOKENS = 500_000
# Text without spaces is a single, arbitrarily long token. Handling long tokens in the join bounds
# the broadcast's size in bytes as well as its entry count.
MAX_BROADCAST_TOKEN_BYTES = 32
_MAX_COUNTS_PER_TASK = 1 << 20


class Tokenizer(NamedTuple):
    """A batch tokenizer whose ``split`` returns a flat token array and per-text offsets into it.

    Every text must produce at least one token. ``token_type`` is the Spark type of the tokens.
    """

    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    token_type: str


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``token`` in ``docs`` and its count ``n``, pre-aggregating per task."""

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            batch_counts = tokenizer.split(batch[0])[0].value_counts()
            buffer.append(pa.record_batch(batch_counts.flatten(), ["token", "n"]))
            if sum(map(len, buffer)) > _MAX_COUNTS_PER_TASK:
                buffer = [_merge_counts(buffer)]
                if 2 * len(buffer[0]) > _MAX_COUNTS_PER_TASK:
                    yield buffer.pop()
        if buffer:
            yield _merge_counts(buffer)

    partial_counts = map_batches(
        docs.select(text_as_utf8()),
        count_partition,
        f"token {tokenizer.token_type}, n bigint",
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))


def sum_weights(
    docs: DataFrame,
    tokenizer: Tokenizer,
    counts: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame],
    broadcast_tokens: int,
) -> DataFrame:
    """Return ``identity``, ``n_tokens``, ``n_known`` and ``score`` for each row of ``docs``.

    Args:
        counts: Token frequencies (``token``, ``n``), used to choose which tokens to broadcast.
        weight_fn: Adds a ``weight`` and a ``known`` flag to a table of distinct ``token`` values.
    """
    spark = docs.sparkSession

    def score_batches(batches: Batches) -> Batches:
        vocabulary, weights = broadcast_weights.value
        for batch in batches:
            tokens, offsets = tokenizer.split(batch[1])
            encoded = tokens.dictionary_encode()
            token_ids = vocabulary.get_indexer(encoded.dictionary.to_numpy(False))[
                encoded.indices
            ]
            rare_indices = np.flatnonzero(token_ids < 0)
            rare_offsets = np.searchsorted(rare_indices, offsets)
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    "n_tokens": np.diff(offsets).astype(np.int64),
                    "n_known": np.diff(offsets) - np.diff(rare_offsets),
                    "score": np.add.reduceat(weights[token_ids], offsets[:-1]),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, tokens.take(rare_indices)
                    ),
                }
            )

    with workspace(spark) as save_result:
        frequent = (
            weight_fn(_select_frequent_tokens(counts, broadcast_tokens))
            .select("token", "weight")
            .toArrow()
        )
        # Append a zero weight for index -1, which get_indexer returns for missing tokens.
        broadcast_weights = spark.sparkContext.broadcast(
            (pd.Index(frequent["token"].to_numpy()), np.append(frequent["weight"], 0.0))
        )
        schema = f"""identity {identity_type()}, n_tokens bigint, n_known bigint, score double,
            rare array<{tokenizer.token_type}>"""
        scored = map_batches(
            docs.select(identity(), text_as_utf8()), score_batches, schema
        )
        partial_scores = materialize(
            scored.withColumn("row", F.monotonically_increasing_id())
        )
        broadcast_weights.unpersist()

        rare_tokens = partial_scores.selectExpr("row", "explode(rare) AS token")
        rare_scores = (
            rare_tokens.join(
                materialize(weight_fn(rare_tokens.select("token").distinct())), "token"
            )
            .groupBy("row")
            .agg(
                F.count_if("known").alias("more_known"),
                F.sum("weight").alias("more_score"),
            )
        )
        return save_result(
            partial_scores.join(rare_scores, "row", "left").selectExpr(
                "identity",
                "n_tokens",
                "n_known + coalesce(more_known, 0) AS n_known",
                "score + coalesce(more_score, 0) AS score",
            )
        )


def _merge_counts(counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(counts)
    encoded = combined["token"].dictionary_encode()
    sums = np.bincount(encoded.indices, combined["n"]).astype(np.int64)
    return pa.record_batch({"token": encoded.dictionary, "n": sums})


def _select_frequent_tokens(counts: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` short tokens, using a frequency cutoff to avoid sorting them."""
    if dict(counts.dtypes)["token"] == "binary":
        counts = counts.where(F.length("token") <= MAX_BROADCAST_TOKEN_BYTES)
    level = F.expr("int(4 * log2(n))").alias("level")
    histogram = counts.groupBy(level).count()  # At most 252 levels.
    cumulative = histogram.selectExpr(
        "level", "sum(count) OVER (ORDER BY level DESC) AS above"
    )
    [cutoff] = cumulative.where(f"above > {limit}").agg(F.max("level")).first()
    return counts.where(level > (-1 if cutoff is None else cutoff)).select("token")
