"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document. Expectation-maximisation estimates each
function's accuracy and combines the votes into a probability. A linear model over hashed features
is trained on these soft labels, so it also scores documents where the functions abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.llm.batches import flat_map_rows, limit_batch_size
from motorpool.llm.label_model import LabelModel
from motorpool.llm.labellers import BAD, GOOD, LABELLERS, votes
from motorpool.llm.linear_scorer import N_FEATURES, LinearScorer, features
from motorpool.llm.text import text_as_utf8


@dataclass(frozen=True)
class QualityModel:
    """Scores text quality from 0 to 1, without truncation. Null, empty and blank texts score 0.

    Scores depend only on ``text``, so duplicate rows score the same and null ids have no effect.
    """

    labels: LabelModel
    scorer: LinearScorer

    @classmethod
    def train(cls, docs: DataFrame, max_examples: int = 8000) -> QualityModel:
        """Fit the label model on all of ``docs`` and the scorer on a sample.

        Texts on which every labelling function abstains do not contribute to training. If no
        document gets a negative vote, the model keeps every text that contains a word.

        Args:
            max_examples: Maximum size of the hash-based sample. Each example uses 8 kB of memory
                in the process that fits the scorer.
        """
        patterns, counts = _count_votes(docs)
        label_model = LabelModel.fit(patterns, counts)
        fraction = max_examples / max(float(counts.sum()), 1)
        examples, sample_votes = _sample_training_examples(
            docs, fraction, min(max_examples, int(counts.sum()))
        )
        return cls(
            label_model, LinearScorer.fit(examples, label_model.posterior(sample_votes))
        )

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``keep`` (``score >= threshold``) for each row."""
        scored = docs.select("doc_id", self._score(docs).alias("score"))
        return scored.withColumn("keep", F.col("score") >= threshold)

    def filter(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that :meth:`classify` keeps, preserving all columns."""
        return docs.where(self._score(docs) >= threshold)

    def _score(self, docs: DataFrame) -> Column:
        limit_batch_size(docs.sparkSession)
        scorer = self.scorer

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            scores = (
                scorer.probability(text) if text.strip() else 0
                for text in texts.to_pylist()
            )
            return pa.array(scores, pa.float64())

        return score(text_as_utf8())


def _count_votes(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Count the distinct vote patterns (at most 4 ** len(LABELLERS)) for the label model."""
    texts = docs.select(text_as_utf8())
    votes_df = flat_map_rows(
        texts, lambda text: [(votes(text),)], "votes array<tinyint>"
    )
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    patterns = np.array([row["votes"] for row in pattern_counts], int).reshape(
        -1, len(LABELLERS)
    )
    return patterns, np.array([row["count"] for row in pattern_counts], float)


def _sample_training_examples(
    docs: DataFrame, fraction: float, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and votes for about ``fraction`` of the documents with a GOOD or BAD vote.

    Rows are streamed into the training matrix. Collecting them as an Arrow table would create two
    extra copies in memory.
    """

    def featurise(sample_key: float, text: bytes) -> Iterator[tuple]:
        if {GOOD, BAD}.intersection(doc_votes := votes(text)):
            yield sample_key, doc_votes, features(text).astype(np.float16).tobytes()

    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / float(1 << 53)
    sampled = docs.select(sample_key.alias("lot"), text_as_utf8()).where(
        F.col("lot") < fraction
    )
    examples = flat_map_rows(
        sampled, featurise, "lot double, votes array<tinyint>, features binary"
    )
    vectors = np.empty((max_examples, N_FEATURES), np.float32)
    sample_votes = []
    for example in examples.orderBy("lot").limit(max_examples).toLocalIterator():
        vectors[len(sample_votes)] = np.frombuffer(example["features"], np.float16)
        sample_votes.append(example["votes"])
    return vectors[: len(sample_votes)], np.array(sample_votes, int).reshape(
        -1, len(LABELLERS)
    )
