"""A word unigram model with add-one smoothing, used as a baseline for the byte model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.llm.token_tables import (
    MAX_BROADCAST_TOKENS,
    Tokenizer,
    count_tokens,
    sum_weights,
)
from motorpool.llm.workspace import workspace


def _tokenize_with_end_token(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into lowercased words followed by an end token.

    Appending a space yields an empty string as the end token, which cannot collide with a word.
    """
    lowercased = pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(lowercased, "", " ")
    )
    words = pc.ascii_split_whitespace(terminated)
    return words.flatten().view(pa.binary()), words.offsets.to_numpy()


_WORD_TOKENIZER = Tokenizer(_tokenize_with_end_token, "binary")


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model built from ``counts`` of ASCII-lowercased words and per-text end tokens."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def train(cls, docs: DataFrame) -> UnigramModel:
        """Train on all ``docs``, including duplicates. A null text adds only an end token."""
        with workspace(docs.sparkSession) as save_result:
            counts = save_result(count_tokens(docs, _WORD_TOKENIZER))
        n_tokens, n_distinct = counts.agg(F.sum("n"), F.count("*")).first()
        return cls(counts, n_tokens or 0, n_distinct)

    def score(
        self, docs: DataFrame, broadcast_tokens: int = MAX_BROADCAST_TOKENS
    ) -> DataFrame:
        """Return each row's ``identity, n_tokens, n_known`` and log10 probability as ``score``."""
        return sum_weights(
            docs, _WORD_TOKENIZER, self.counts, self._weigh, broadcast_tokens
        )

    def _weigh(self, tokens: DataFrame) -> DataFrame:
        return tokens.join(self.counts, "token", "left").selectExpr(
            "token",
            f"log10((coalesce(n, 0) + 1) / {self.n_tokens + self.n_distinct + 1}) AS weight",
            "n IS NOT NULL AS known",
        )
