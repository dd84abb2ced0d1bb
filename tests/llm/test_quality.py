import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from motorpool.llm import queries
from motorpool.llm.label_model import LabelModel
from motorpool.llm.labellers import NOT_EVALUATED
from motorpool.llm.linear_scorer import N_FEATURES, LinearScorer, features
from motorpool.llm.quality import QualityModel
from motorpool.llm.tables import read_documents
from tests.llm.corpora import (
    index_by_id,
    corpus,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.7, 0.55])
    true_labels = rng.choice([1, -1], (50_000, 1), p=[0.7, 0.3])
    accuracy_draws, coverage_draws = rng.random((2, 50_000, 6))
    votes = np.where(accuracy_draws < accuracies, true_labels, -true_labels) * (
        coverage_draws < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.shares == pytest.approx([0.3, 0.7], abs=0.015)
    is_positive = true_labels[:, 0] > 0
    assert np.mean((model.posterior(votes) > 0.5) == is_positive) > np.mean(
        (votes.sum(1) >= 0) == is_positive
    )


def test_label_model_matches_reference_implementation():
    rng = np.random.default_rng(1)
    votes = np.where(rng.random((300, 4)) < 0.5, rng.choice([1, -1], (300, 1)), 0)
    votes = np.where(
        rng.random((300, 4)) < 0.15, rng.choice([-1, 1, NOT_EVALUATED], (300, 4)), votes
    )
    rows = [row for row in votes.tolist() if 1 in row or -1 in row]
    posteriors = [(1 + np.sign(row.count(1) - row.count(-1))) / 2 for row in rows]

    def compute_joint_probs(weights, prior):
        vote_counts = [dict(prior) for _ in range(4)]
        for row, weight in zip(rows, weights):
            for counts, vote in zip(vote_counts, row):
                counts.update({vote: counts[vote] + weight} if vote in counts else {})
        class_prior = (sum(weights) + 1) / (len(rows) + 2)
        rates = [
            {vote: n / sum(counts.values()) for vote, n in counts.items()}
            for counts in vote_counts
        ]
        return [
            class_prior * math.prod(r.get(vote, 1) for r, vote in zip(rates, row))
            for row in rows
        ]

    for _ in range(200):
        negative_probs = compute_joint_probs(
            [1 - p for p in posteriors], {-1: 1, 0: 1, 1: 0.1}
        )
        posteriors = [
            pos / (pos + neg)
            for pos, neg in zip(
                compute_joint_probs(posteriors, {-1: 0.1, 0: 1, 1: 1}), negative_probs
            )
        ]
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.posterior(np.array(rows)) == pytest.approx(posteriors, abs=1e-5)
    assert max(posteriors) < 1


def test_features_match_reference_implementation():
    def iter_gap_buckets(keys):
        last_seen = {}
        for i, key in enumerate(keys):
            if i:
                yield (i - last_seen.get(key, i)).bit_length()
            last_seen[key] = i

    text = f"{generate_prose(1, 300)} WIN!! 42 la la".encode()
    word_hashes = [zlib.crc32(word) for word in text.lower().split()]
    shape = re.sub(
        rb"[A-Z]", b"A", re.sub(rb"\d", b"0", re.sub(rb"[a-z\x80-\xff]", b"a", text))
    )
    trigrams = [
        int.from_bytes(shape[n : n + 3].ljust(3), "little") << 8
        for n in range(len(shape))
    ]
    length_bucket = [len(word_hashes).bit_length() // 2]
    expected = np.zeros(N_FEATURES)
    for n, keys in enumerate(
        [
            word_hashes,
            trigrams,
            iter_gap_buckets(word_hashes),
            iter_gap_buckets(zip(word_hashes, word_hashes[1:])),
            length_bucket,
        ]
    ):
        bucket_counts = Counter(
            (key + 64 * n) * 0x9E3779B1 % 2**32 * N_FEATURES >> 32 for key in keys
        )
        for bucket, count in bucket_counts.items():
            expected[bucket] += math.sqrt(count / bucket_counts.total())
    assert features(text) == pytest.approx(expected, abs=1e-6)


def test_scorer_recovers_weights_from_soft_labels():
    rng = np.random.default_rng(2)
    examples = np.zeros((500, N_FEATURES), np.float32)
    weights = rng.normal(size=5)
    examples[:, :5] = rng.random((500, 5))
    scorer = LinearScorer.fit(
        examples, 1 / (1 + np.exp(0.5 - examples[:, :5] @ weights))
    )
    assert [*scorer.weights[:5], scorer.bias] == pytest.approx(
        [*weights, -0.5], abs=0.05
    )


def assert_agrees_with_labels(predictions, folder):
    labels = [
        row
        for row in read_sample_rows(folder, "labels")
        if row["doc_id"] in predictions
    ]
    keep_flags_by_label = [
        [predictions[r["doc_id"]]["keep"] for r in labels if r["quality"] == q]
        for q in (0, 1)
    ]
    assert (
        np.mean(keep_flags_by_label[0]) < 0.05
        and np.mean(keep_flags_by_label[1]) > 0.99
    )


def test_predictions_match_labels_unseen_in_training(spark, data_dir):
    folder = data_dir / "sf0.01"
    predictions = index_by_id(queries.quality_scores(spark, folder))
    assert len(predictions) == len(read_sample_rows(folder))
    assert_agrees_with_labels(predictions, folder)


def test_model_trained_on_small_sample_generalizes_to_held_out_documents(
    spark, data_dir
):
    docs = read_documents(spark, data_dir / "sf0.01")
    model = QualityModel.train(docs.where("doc_id % 2 = 0"), max_examples=300)
    held_out = index_by_id(model.classify(docs.where("doc_id % 2 = 1")))
    assert_agrees_with_labels(held_out, data_dir / "sf0.01")


def test_filter_retains_all_documents_in_clean_corpus(spark):
    docs = corpus(
        spark,
        [generate_prose(n, 1 + n * 3) for n in range(100)]
        + [generate_prose("long", 100_000)],
    )
    assert QualityModel.train(docs).filter(docs).count() == 101


def test_handles_edge_case_inputs(spark):
    # The low-quality rows are synthetic, deliberately corrupted text.
    low_quality = [(90, "BUY!! NOW!! " * 40), (91, "spam " * 80)]
    clean = [(n, generate_prose(n, 90)) for n in range(8)] + [
        (0, generate_prose(0, 90)),
        (None, generate_prose("x", 90)),
    ]
    docs = with_conflicting_columns(
        corpus(spark, [*clean, *low_quality, (92, None), (93, ""), (94, " \n")])
    )
    filtered_df = QualityModel.train(docs).filter(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean)
    untrained_model = QualityModel.train(corpus(spark, []))
    assert untrained_model.classify(corpus(spark, [])).count() == 0
    assert untrained_model.filter(docs).count() == len(clean + low_quality)


def test_training_does_not_copy_examples_into_arrow_memory_pool(spark, data_dir):
    docs = read_documents(spark, data_dir / "sf0.001")
    pool = pa.default_memory_pool()
    allocated_before = pool.total_bytes_allocated()
    QualityModel.train(docs)
    assert pool.total_bytes_allocated() - allocated_before < 20 * N_FEATURES
