"""Score texts by their code length under a prediction by partial matching (PPM) model.

Each byte is predicted from the longest context it followed in training. Every longer context that
was observed, but never followed by this byte, incurs an escape. As in Moffat's method C, the escape
count is the context's number of distinct successors. Those successors are then excluded from the
shorter context, since they have been ruled out. After escaping the empty context, the model falls
back to a uniform distribution over unseen bytes.

The trie is stored as node and edge tables, so it scales beyond one machine without pruning.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.llm.batches import concat_text_bytes
from motorpool.llm.token_tables import (
    MAX_BROADCAST_TOKENS,
    Tokenizer,
    count_tokens,
    sum_weights,
)
from motorpool.llm.workspace import workspace

# This byte never occurs in UTF-8. It marks the end of each text and pads the initial context.
BOUNDARY = 0xFF
_ALPHABET_SIZE = 256
_MAX_ORDER = 6


@dataclass(frozen=True)
class PpmModel:
    """A trie of byte contexts, each packed into an integer with the most recent byte lowest.

    Attributes:
        edges: How often (``n``) each ``symbol`` followed each ``context`` at each ``depth``.
        nodes: Per-context ``total`` count, number of ``distinct`` successors, and ``excludes``:
            those successors' count in the next shorter context, which is excluded on escape.
    """

    order: int
    edges: DataFrame
    nodes: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4) -> PpmModel:
        """Count contexts of up to ``order`` bytes in every row of ``docs``, including duplicates.

        A-Z are lowercased and null texts are treated as empty. Empty input gives a uniform model.
        """
        if not 0 <= order <= _MAX_ORDER:
            raise ValueError(f"the order must be between 0 and {_MAX_ORDER}")
        with workspace(docs.sparkSession) as persist:
            contexts = _explode_contexts(
                count_tokens(docs, _make_tokenizer(order)), order
            )
            edges = persist(
                contexts.groupBy("depth", "context", "symbol").agg(
                    F.sum("n").alias("n")
                )
            )
            parent_edges = edges.selectExpr(
                "depth + 1 AS depth", "context AS parent", "symbol", "n AS n_in_parent"
            )
            nodes = (
                edges.withColumn(
                    "parent", F.expr(_context_suffix_sql("context", "depth - 1"))
                )
                .join(parent_edges, ["depth", "parent", "symbol"], "left")
                .groupBy("depth", "context")
                .agg(
                    F.sum("n"),
                    F.count("*"),
                    F.coalesce(F.sum("n_in_parent"), F.count("*")),
                )
                .toDF("depth", "context", "total", "distinct", "excludes")
            )
            return cls(order, edges, persist(nodes))

    def score(
        self, docs: DataFrame, broadcast_tokens: int = MAX_BROADCAST_TOKENS
    ) -> DataFrame:
        """Return each row's ``score``: the log10 probability of its bytes and end-of-text marker.

        ``identity.doc_id`` identifies the row; null and duplicate ids are preserved. ``n_tokens``
        counts its symbols, and ``n_known`` counts those predicted without an escape. Texts are
        never truncated, and other columns are ignored.
        """
        ngrams = self.edges.where(f"depth = {self.order}")
        counts = ngrams.selectExpr("shiftleft(context, 8) | symbol AS token", "n")
        return sum_weights(
            docs, _make_tokenizer(self.order), counts, self._weigh, broadcast_tokens
        )

    def _weigh(self, ngrams: DataFrame) -> DataFrame:
        """Compute n-gram log10 probabilities, backing off until a context predicts the symbol."""
        context_stats = (
            _explode_contexts(ngrams, self.order)
            .join(self.nodes, ["depth", "context"], "left")
            .join(self.edges, ["depth", "context", "symbol"], "left")
        )
        node_sql = "if(total > 0, struct(depth, n, total, distinct, excludes), NULL)"
        backoff_sql = f"""aggregate(
            path,
            struct(0D AS weight, 0L AS excluded, false AS coded),
            (so_far, node) -> if(so_far.coded, so_far, struct(
                so_far.weight + log10(
                    coalesce(node.n, node.distinct) / (node.total - so_far.excluded + node.distinct)
                ) AS weight,
                node.excludes AS excluded,
                node.n IS NOT NULL AS coded)),
            last -> last.weight - if(last.coded, 0, log10({_ALPHABET_SIZE} - last.excluded)))"""
        return (
            context_stats.groupBy("token")
            .agg(
                F.expr(f"sort_array(collect_list({node_sql}), false) AS path"),
                F.expr(f"count(n) > {self.order} AS known"),
            )
            .selectExpr("token", f"{backoff_sql} AS weight", "known")
        )


def _make_tokenizer(order: int) -> Tokenizer:
    return Tokenizer(partial(_encode_ngrams, order=order), "bigint")


def _encode_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte or end-of-text marker and its ``order`` preceding bytes into one integer."""
    data, offsets = concat_text_bytes(texts)
    text_indices = np.arange(len(offsets))
    padded = np.insert(data, np.repeat(offsets, order + 1), BOUNDARY).tobytes().lower()
    windows = np.ndarray(len(padded), ">u8", bytes(7) + padded, strides=(1,))
    is_target = np.ones(len(padded), bool)
    is_target[
        np.add.outer(offsets + (order + 1) * text_indices, np.arange(1, order + 1))
    ] = False
    is_target[0] = False
    ngrams = windows[is_target].astype(np.int64) & ((1 << 8 * (order + 1)) - 1)
    return pa.array(ngrams), offsets + text_indices


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram ``token`` into one row per ``depth``, with ``context`` and ``symbol``."""
    return ngrams.selectExpr("*", f"explode(sequence(0, {order})) AS depth").selectExpr(
        "*",
        f"{_context_suffix_sql('token >> 8', 'depth')} AS context",
        "token & 255 AS symbol",
    )


def _context_suffix_sql(context: str, n_bytes: str) -> str:
    return f"({context}) & (shiftleft(1L, 8 * ({n_bytes})) - 1)"
