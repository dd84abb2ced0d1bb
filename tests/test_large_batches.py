"""Batches too large to broadcast apply a Bloom filter to stored rows, with identical verdicts."""

import re

import pytest

from motorpool.admission import batch
from motorpool.operators import key_filters
from motorpool.operators.key_filters import bloom_filter_condition
from motorpool.plans.intake import replay_request_log
from motorpool.schema import TABLES
from motorpool.sources import open_store
from motorpool.sources.requests import each_once_in_bulk
from tests.support import assert_same_rows, make_df, write_export
from tests.worlds import generate_random_dataset


@pytest.mark.parametrize(("max_words", "most_kept"), [(1 << 19, 7000), (2, 100_000)])
def test_bloom_filter_has_no_false_negatives_even_if_saturated(
    spark, monkeypatch, max_words, most_kept
):
    monkeypatch.setattr(key_filters, "_MAX_WORDS", max_words)
    df = spark.range(-50_000, 50_000)
    filtered_df = df.where(
        bloom_filter_condition(df, df.where("id % 50 = 0").selectExpr("int(id) AS id"))
    )
    assert filtered_df.where("id % 50 = 0").count() == 2000
    assert filtered_df.count() <= most_kept
    assert df.where(bloom_filter_condition(df, df.limit(0))).isEmpty()


def test_bulk_deduplication_removes_only_exact_duplicates(spark):
    rows = [(seq, "a") for seq in (*range(200), None, 3, 3, 7, None)] + [(7, "b")]
    requests_df = make_df(spark, "seq bigint, kind string", rows)
    assert_same_rows(each_once_in_bulk(requests_df), list(set(rows)))


def test_large_batch_applies_bloom_filter_to_bookings(
    spark, tmp_path, written_plans, monkeypatch
):
    dataset = generate_random_dataset(5, 300)
    dataset["requests"] = [
        row for row in dataset["requests"] if not row["kind"].endswith("_employee")
    ]
    export_dir = write_export(tmp_path, dataset)
    broadcast_store = open_store(spark, export_dir)
    bloom_store = open_store(spark, export_dir)
    replay_request_log(spark, broadcast_store)
    written_plans.clear()
    monkeypatch.setattr(batch, "_MAX_BROADCAST_KEYS", 10)
    replay_request_log(spark, bloom_store)
    lookup_plans = [plan for plan in written_plans if "bookings_bid" in plan]
    assert len(lookup_plans) >= 4
    assert all(re.search(r"Filter .*xxhash64\(bid#", plan) for plan in lookup_plans)
    for name in (*TABLES, "journal", "quarantine"):
        assert_same_rows(bloom_store[name], broadcast_store[name])
