import math
import pickle
import zlib
from collections import Counter, defaultdict

import pytest

from motorpool.llm import queries
from motorpool.llm.ppm import BOUNDARY, PpmModel
from motorpool.llm.unigrams import UnigramModel
from tests.llm.corpora import (
    index_by_id,
    corpus,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, records


def iter_context_symbol_pairs(text, order):
    padded = (
        bytes([BOUNDARY] * order) + (text or "").encode().lower() + bytes([BOUNDARY])
    )
    return ((padded[i - order : i], padded[i]) for i in range(order, len(padded)))


class ReferencePpm:
    """Textbook PPM implementation that tracks excluded symbols in an explicit set."""

    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        for (context, symbol), n in Counter(
            pair for t in texts for pair in iter_context_symbol_pairs(t, order)
        ).items():
            for start in range(order + 1):
                self.trie[context[start:]][symbol] += n

    def probability(self, context, symbol):
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.trie.get(context[start:]):
                total = len(counts) + sum(
                    n for s, n in counts.items() if s not in excluded
                )
                if symbol in counts:
                    return probability * counts[symbol] / total
                probability *= len(counts) / total
                excluded |= set(counts)
        return probability / (256 - len(excluded))

    def score(self, text):
        pair_counts = Counter(iter_context_symbol_pairs(text, self.order))
        return sum(
            n * math.log10(self.probability(*pair)) for pair, n in pair_counts.items()
        )


def test_report_matches_reference_models(spark, tmp_path):
    rows = [
        (n, f"{generate_prose(n, 60)} {chr(0x400 + n)}{n}") for n in range(60)
    ] + make_edge_case_rows()
    held_out = {row[0] for row in rows if zlib.crc32(str(row[0]).encode()) % 7 == 2}
    train_texts = [row[1] for row in rows if row[0] not in held_out]

    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(t for text in train_texts for t in tokenize(text))
    ppm = ReferencePpm(train_texts, 4)
    report = index_by_id(
        queries.language_model_scores(spark, write_corpus(tmp_path, rows))
    )
    assert held_out and len(report) == len(rows)
    for doc_id, text, *_ in rows:
        result, frequencies = report[doc_id], [
            counts[token] for token in tokenize(text)
        ]
        assert result["held_out"] == (doc_id in held_out)
        assert (result["n_tokens"], result["n_known"]) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert result["train_tokens"] == counts.total()
        base_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in frequencies
        )
        assert result["base_score"] == pytest.approx(base_score, rel=1e-9)
        assert result["score"] == pytest.approx(ppm.score(text), rel=1e-9)


@pytest.mark.parametrize("order, broadcast_tokens", [(0, 1000), (2, 0), (6, 50)])
def test_scores_are_independent_of_broadcast_limit(spark, order, broadcast_tokens):
    train_texts = [generate_prose(n, 80) for n in range(20)]
    test_texts = [generate_prose("new", 80), generate_prose("new", 80)[::-1], "", "?!"]
    model = PpmModel.train(corpus(spark, train_texts), order)
    reference = ReferencePpm(train_texts, order)
    scored = model.score(corpus(spark, test_texts), broadcast_tokens)
    results = index_by_id(scored.select("identity.doc_id", "score"))
    scores = [results[n]["score"] for n in range(len(test_texts))]
    assert scores == pytest.approx(
        [reference.score(text) for text in test_texts], rel=1e-9
    )
    assert order == 0 or scores[0] > scores[1] / 2


def test_long_words_are_joined_instead_of_broadcast(spark, monkeypatch):
    original_broadcast = spark.sparkContext.broadcast
    sizes = []

    def spy_broadcast(value):
        sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    docs = corpus(spark, [f"see {str(n // 2) * 20_000}" for n in range(100)])
    scores = [row["score"] for row in records(UnigramModel.train(docs).score(docs))]
    assert scores == pytest.approx(
        [math.log10(101 * 3 * 101 / (300 + 52 + 1) ** 3)] * 100
    )
    assert sizes and max(sizes) < 2000


def test_report_preserves_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [(None, "a b"), (None, "c"), (1, "a"), (1, "a"), (1, "d e f")]
    report = queries.language_model_scores(spark, write_corpus(tmp_path, rows))
    held_out = zlib.crc32(b"1") % 7 == 2
    expected = [
        (doc_id, held_out and doc_id == 1, len(text.split()) + 1)
        for doc_id, text in rows
    ]
    assert_same_rows(report, expected, ["doc_id", "held_out", "n_tokens"])


def test_ppm_exclusion_matches_textbook_example(spark):
    """Only "c" follows "ra" in training, so escaping to context "a" excludes it."""
    model = PpmModel.train(corpus(spark, ["abracadabrac"]), order=2)
    [result] = records(
        model._weigh(make_df(spark, "token bigint", [(int.from_bytes(b"rad"),)]))
    )
    assert 10 ** result["weight"] == pytest.approx(1 / 3 * 1 / 6)


def test_handles_nulls_duplicates_and_empty_input(spark):
    empty_docs = corpus(spark, [])
    docs = with_conflicting_columns(corpus(spark, [(None, "ab"), (1, "ab"), (1, "ab")]))
    untrained = PpmModel.train(empty_docs)
    scores = [row["score"] for row in records(untrained.score(docs))]
    assert scores == pytest.approx([-3 * math.log10(256)] * 3)
    assert untrained.score(empty_docs).count() == 0
    results = records(UnigramModel.train(empty_docs).score(docs).drop("identity"))
    assert results == [{"n_tokens": 2, "n_known": 0, "score": 0.0}] * 3
