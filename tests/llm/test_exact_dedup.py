import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from motorpool.catalog import load_reference_sql
from motorpool.llm import queries
from motorpool.llm.exact_dedup import (
    drop_exact_duplicates,
    find_frequent_digests,
    mark_exact_duplicates,
)
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    run_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows


def make_skewed_rows():
    case_variants = ["Hot É", "hOT É", "HOT É"]
    texts = (
        case_variants[n % 9 // 3] if n % 3 == 0 else f"text {n // 5}"
        for n in range(900)
    )
    return [*enumerate(texts), (950, "hot é"), *make_edge_case_rows()]


def test_matches_reference_sql_on_skewed_data(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, make_skewed_rows())
    expected = run_sql(corpus_dir, load_reference_sql(queries.exact_copies))
    assert_same_rows(queries.exact_copies(spark, corpus_dir), expected)
    assert_same_rows(
        mark_exact_duplicates(corpus(spark, make_skewed_rows()), counters=24), expected
    )
    deduplicated = drop_exact_duplicates(corpus(spark, make_skewed_rows()), counters=24)
    assert_same_rows(deduplicated, expected.filter(expected["kept"]), ["doc_id"])


def test_duplicate_flags_match_python_reference(spark):
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in make_skewed_rows():
        ids_by_digest[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(
            doc_id
        )
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids), digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    ]
    assert_same_rows(
        mark_exact_duplicates(corpus(spark, make_skewed_rows()), counters=24), expected
    )


def test_matches_reference_sql_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    expected = run_sql(sample_dir, load_reference_sql(queries.exact_copies))
    assert_same_rows(queries.exact_copies(spark, sample_dir), expected)


def test_frequent_digests_are_bounded_and_include_all_heavy_hitters(spark):
    digest = F.expr(
        "string(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 5 = 0 THEN -2 ELSE id END)"
    )
    digests = spark.range(30_000, numPartitions=7).select(digest.alias("text_sha256"))
    frequent_digests = {row[0] for row in find_frequent_digests(digests, 64).collect()}
    assert {"-1", "-2"} <= frequent_digests and len(frequent_digests) <= 64


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(None, "a"), (1, "A"), (2, "b"), (2, "b"), (None, "c"), (3, None), (4, "")]
    docs = with_conflicting_columns(corpus(spark, rows))
    expected = [(None, 1, 2, False), (1, 1, 2, True), (None, None, 1, True)]
    expected += [(2, 2, 2, True)] * 2 + [(3, 4, 2, False), (4, 4, 2, True)]
    assert_same_rows(mark_exact_duplicates(docs).drop("text_sha256"), expected)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(1, "A"), (2, "b"), (None, "c"), (4, "")],
    )
    assert mark_exact_duplicates(corpus(spark, [])).count() == 0
