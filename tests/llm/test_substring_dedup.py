import random

import pytest

from motorpool.catalog import load_reference_sql
from motorpool.llm import queries
from motorpool.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    index_by_id,
    corpus,
    make_edge_case_rows,
    generate_prose,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def deduplicate_brute_force(rows, window):
    seen, deduplicated = set(), {}
    for doc_id, text, *_ in sorted(rows):
        words = (text or "").encode().split()
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        deduplicated[doc_id] = (
            len(words),
            [word for i, word in enumerate(words) if i not in removed_positions],
        )
        seen.update(ngrams)
    return deduplicated


def assert_matches_brute_force(spark, rows, window):
    actual = index_by_id(remove_repeated_passages(corpus(spark, rows), window))
    actual = {
        doc_id: (row["n_words"], row["text"].encode().split())
        for doc_id, row in actual.items()
    }
    assert actual == deduplicate_brute_force(rows, window)


def make_numbered_words(prefix, n_words):
    return " ".join(f"{prefix}.{k}" for k in range(n_words))


def test_sample_matches_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.01"
    expected = run_sql(folder, load_reference_sql(queries.repeated_passages))
    assert_same_rows(queries.repeated_passages(spark, folder), expected)


def test_detects_full_windows_at_every_alignment_and_ignores_shorter_matches(spark):
    texts = [
        f"{make_numbered_words(f'{side}{a}-{b}', offset)} {make_numbered_words(f'{a}-{b}', 50 - (a == 31))}"
        for a in range(32)
        for b in range(31)
        for side, offset in (("first", 100 + a), ("second", b))
    ]
    rows = [
        *enumerate(texts, 2000),
        *make_edge_case_rows(),
        (5000, generate_prose("long", 40_000)),
        (5001, "a " * 999),
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_detects_passage_when_earlier_document_contains_all_its_anchors(spark):
    words = make_numbered_words("w", 50).split()
    partial_matches = [
        " ".join([make_numbered_words(n, n), *words[:49], "|", *words[1:]])
        for n in range(31)
    ]
    assert_matches_brute_force(
        spark, list(enumerate([*partial_matches, " ".join(words), " ".join(words)])), 50
    )


@pytest.mark.parametrize("window", [1, 6, 12])
def test_highly_repetitive_random_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(40)]
    assert_matches_brute_force(spark, list(enumerate(texts)), window)


def test_deduplicates_long_periodic_texts(spark):
    docs = corpus(spark, ["over and again " * 100_000] * 3)
    result = remove_repeated_passages(docs).selectExpr("doc_id", "length(text)")
    assert_same_rows(result, [(0, 1_500_000), (1, 0), (2, 0)])


def test_handles_edge_case_inputs(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, "x\n\ny a\tb c z"),
        (3, "A b c"),
    ]
    result = remove_repeated_passages(with_conflicting_columns(corpus(spark, rows)), 3)
    expected = [(1, "a b c"), (None, "a b c"), (2, "x\n\ny z"), (3, "A b c")]
    assert_same_rows(result.select("doc_id", "text"), expected)
    assert remove_repeated_passages(corpus(spark, [])).count() == 0


def test_distinct_texts_with_same_id_are_separate_documents(spark):
    rows = [(7, "a b c"), (7, "d e f"), (7, "d e f"), (9, "a b c x d e f"), (-1, "y")]
    result = remove_repeated_passages(corpus(spark, rows), 3).select("doc_id", "text")
    assert_same_rows(result, [(7, "a b c"), (7, "d e f"), (9, "x "), (-1, "y")])
