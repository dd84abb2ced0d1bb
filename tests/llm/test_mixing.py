import math
import statistics
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from motorpool.llm import queries
from motorpool.llm.hypergeometric import allocate_quotas, hypergeometric_quantile
from motorpool.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, records


def compute_reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[n % 3] for n, name in enumerate(names)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def test_each_source_is_within_half_a_document_of_target_size(
    spark, data_dir, tmp_path
):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_sample_rows(data_dir / "sf0.01")
    ]
    rows += [*make_edge_case_rows(), (3000, "", "wordless"), (None, "no id", "a")]
    report = records(queries.mix_report(spark, write_corpus(tmp_path, rows + rows[:9])))
    positions = [pos for row in report for pos in row["places"].split(",") if pos]
    assert sorted(positions) == sorted(f"0:{slot}" for slot in range(len(positions)))
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows
    }
    assert_same_rows(report, list(word_counts.items()), ["doc_id", "size"])

    sizes = Counter()
    for doc_id, _, source in rows:
        sizes[source] += word_counts[doc_id]
    for source, target in compute_reference_targets(sizes).items():
        source_rows = [row for row in report if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2
        )
        epochs = target / max(sizes[source], 1)
        for row in source_rows:
            assert row["taken"] in (
                row["size"] * int(epochs),
                row["size"] * math.ceil(epochs),
            )


def test_mix_is_shuffled_deterministically_into_balanced_shards(spark, configure):
    rows = [
        (n, generate_prose(n, 10), "hot" if n % 3 else f"source {n % 900}")
        for n in range(1200)
    ]
    config = MixConfig(weights=[600] + [1] * 300, block_words=10, shard_blocks=100)
    mixed = mix_sources(corpus(spark, rows), config).select(
        "shard", "slot", "epoch", "document.*"
    )
    mixed = records(mixed)
    assert mixed == sorted(mixed, key=lambda row: (row["shard"], row["slot"]))
    assert {(row["doc_id"], row["text"], row["source"]) for row in mixed} == set(rows)
    assert len({(row["doc_id"], row["epoch"]) for row in mixed}) == len(mixed)
    for shard in range(math.ceil(len(mixed) / 100)):
        shard_rows = sorted(
            (row["slot"], row["source"]) for row in mixed if row["shard"] == shard
        )
        assert [slot for slot, _ in shard_rows] == list(
            range(len(shard_rows))
        ) and 90 <= len(shard_rows) <= 100
        assert 20 < sum(source == "hot" for _, source in shard_rows[:50]) < 47

    configure({"spark.sql.shuffle.partitions": 5})
    rerun = mix_sources(corpus(spark, rows[::-1], 2), config)
    assert_same_rows(rerun.select("shard", "slot", "epoch", "document.*"), mixed)


def test_hypergeometric_quantiles_match_exact_distribution(spark):
    probabilities = spark.range(1000).select(
        ((F.col("id") + 0.5) / 1000).alias("chance")
    )
    for n_good, n_bad, draws in [
        (5, 9, 7),
        (30, 2, 20),
        (0, 4, 2),
        (3, 3, 6),
        (4000, 6000, 5000),
    ]:
        params = (F.lit(n).cast("bigint") for n in (n_good, n_bad, draws))
        quantiles = probabilities.select(
            hypergeometric_quantile(*params, F.col("chance"))
        )
        frequencies = Counter(row[0] for row in quantiles.collect())
        for k, n in frequencies.items():
            pmf = (
                math.comb(n_good, k)
                * math.comb(n_bad, draws - k)
                / math.comb(n_good + n_bad, draws)
            )
            assert pmf > 0 and abs(n - 1000 * pmf) <= 1


def make_quota_table(spark, quotas):
    rows = list(zip(range(len(quotas)), accumulate([0, *quotas]), quotas))
    return make_df(spark, "colour bigint, first bigint, n bigint", rows)


def allocate_shards_brute_force(counts, low, high, shard_size, seed):
    """Reproduce the ``allocate_quotas`` split tree using exact probabilities.

    Hashes are chained because Spark seeds each value's hash with the previous hash.
    """
    if high - low == 1:
        return [(low, category, n) for category, n in counts.items()]
    middle = (low + high + 1) // 2
    node_hash = 42
    left = {}
    for value in (seed, low, high, 0):
        node_hash = xxh64_intdigest(value.to_bytes(4, "little"), node_hash)
    node_hash = xxh64_intdigest(node_hash.to_bytes(8, "little"), 42)
    draws, remaining = (middle - low) * shard_size, sum(counts.values())
    for index, (category, n) in enumerate(counts.items()):
        probability = Fraction(
            xxh64_intdigest(index.to_bytes(4, "little"), node_hash), 2**64
        )
        remaining -= n
        cum_weights = accumulate(
            math.comb(n, k) * math.comb(remaining, draws - k) for k in range(draws + 1)
        )
        left[category] = sum(
            weight <= probability * math.comb(n + remaining, draws)
            for weight in cum_weights
        )
        draws -= left[category]
    halves = (+Counter(left), low, middle), (
        Counter(counts) - Counter(left),
        middle,
        high,
    )
    return [
        row
        for half in halves
        for row in allocate_shards_brute_force(*half, shard_size, seed)
    ]


def test_quota_allocation_matches_exact_arithmetic(spark):
    quotas = [400, 3, 0, 250, 47]
    expected = allocate_shards_brute_force(
        +Counter(dict(enumerate(quotas))), 0, 7, 100, seed=5
    )
    allocations = allocate_quotas(
        make_quota_table(spark, quotas).where("n > 0"), 100, seed=5
    )
    assert_same_rows(allocations, expected, ["shard", "colour", "n"])


@pytest.mark.parametrize(
    "others", [[0, 19_999, 1], [25] * 800], ids=["one group", "four groups"]
)
def test_quota_allocation_assigns_each_item_once_with_expected_variance(spark, others):
    allocations = records(
        allocate_quotas(make_quota_table(spark, [10_000, *others]), 100, seed=1)
    )
    items = [
        item
        for row in allocations
        for item in range(row["first"], row["first"] + row["n"])
    ]
    assert sorted(items) == list(range(30_000))
    assert all(
        sum(row["n"] for row in allocations if row["shard"] == s) == 100
        for s in range(300)
    )
    first_category_counts = [row["n"] for row in allocations if row["colour"] == 0]
    assert statistics.variance(first_category_counts) == pytest.approx(
        100 * 1 / 3 * 2 / 3, rel=0.25
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (None, "c d", None), (2, None, "s")]
    docs = with_conflicting_columns(corpus(spark, rows))
    mixed = mix_sources(docs, MixConfig(budget=5)).select("document.*")
    assert mixed.columns == docs.columns
    assert_same_rows(mixed.select("doc_id", "shard"), [(1, "mine"), (None, "mine")] * 2)
    assert plan_mix(corpus(spark, [])).draws.count() == 0
