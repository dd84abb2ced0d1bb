import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from motorpool.llm.bond import SCORE_LIMIT, Block, TopKAccumulator, Vectors
from motorpool.llm.hard_negatives import MiningConfig, mine_hard_negatives
from motorpool.llm.tables import read_embeddings
from tests.llm.corpora import read_sample_rows
from tests.support import assert_same_rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)
EVERY_TENTH_FILTER = "vec_id % 10 = 0"


def embeddings(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(3)


def mine_negatives_brute_force(rows, config=MiningConfig(), anchor_stride=10):
    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) and abs(x) < 1e9 for x in vector)
    ]
    low, high = config.percent
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (sum(map(int.__mul__, anchor, v)), vec_id, label)
            for vec_id, v, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ]
        for positive_score, positive_id, _ in positives[: config.n_positives]:
            negatives = [
                r
                for r in scored
                if r[2] != anchor_label
                and low * positive_score <= 100 * r[0] <= high * positive_score
            ]
            for rank, (score, vec_id, _) in enumerate(
                negatives[: config.n_negatives], 1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, vec_id, positive_score, score)
                )
    return triplets


def test_matches_brute_force_on_sample_data(spark, data_dir, written_plans):
    sample_dir = data_dir / "sf0.01"
    rows = [tuple(row.values()) for row in read_sample_rows(sample_dir, "embeddings")]
    triplets = mine_hard_negatives(
        read_embeddings(spark, sample_dir), F.expr(EVERY_TENTH_FILTER)
    )
    assert triplets.count() > 2000
    assert_same_rows(triplets, mine_negatives_brute_force(rows))
    assert not any(
        "Cartesian" in plan or "NestedLoop" in plan for plan in written_plans
    )


@pytest.mark.parametrize(
    "limits", [{}, {"wave_cells": 150, "block_cells": 60}], ids=str
)
def test_handles_ties_and_edge_cases_across_batch_and_block_sizes(spark, limits):
    rng = random.Random(5)

    def generate_quantized_vector():
        return [rng.randint(-3, 3) / 256 for _ in range(rng.choice([3, 4, 4, 4, 5]))]

    shared_vector = generate_quantized_vector()
    rows = [
        (n, shared_vector if n % 3 else generate_quantized_vector(), rng.randrange(3))
        for n in range(-40, 260)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [None, 1.0],
        [math.nan],
        [1.0, -math.inf],
        [1e30],
        [9e4] * 9,
    ]
    rows += [(300 + 10 * n, vector, 1) for n, vector in enumerate(edge_cases)]
    rows += [
        (500, shared_vector, None),
        (None, shared_vector, 0),
        (510, shared_vector, 99),
        *rows[40:43],
    ]
    config = replace(MiningConfig(n_positives=3, n_negatives=4), **limits)
    df = embeddings(spark, rows).selectExpr(
        "*", "0 AS score", "0 AS rank", "0 AS window"
    )
    triplets = mine_hard_negatives(df, F.expr(EVERY_TENTH_FILTER), config)
    assert_same_rows(triplets, mine_negatives_brute_force(rows, config))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, [1.0], 0)],
        [(0, [1.0], 0)],
        [(0, [math.nan], 0)],
        [(0, [], 0), (1, [], 0)],
    ],
    ids=["empty", "no anchor", "no positive", "no sound anchor", "no negative"],
)
def test_returns_empty_result_with_schema_when_no_triplets_exist(spark, rows):
    triplets = mine_hard_negatives(embeddings(spark, rows), F.expr(EVERY_TENTH_FILTER))
    assert [dtype for _, dtype in triplets.dtypes] == ["bigint"] * 2 + ["int"] + [
        "bigint"
    ] * 3
    assert triplets.count() == 0


@pytest.mark.parametrize("largest", [3, 200, 10**6, 10**8])
def test_pruning_preserves_top_k_in_each_score_window(largest):
    rng = np.random.default_rng(largest)
    values = rng.integers(-largest, largest, (900, 24)) // rng.integers(1, 3, 24)
    ids = rng.permutation(len(values))
    all_vectors = Vectors(ids, ids, values)
    blocks = [
        Block(Vectors(*(c[n::3] for c in all_vectors)), all_vectors) for n in range(3)
    ]
    for anchor in values[:30]:
        scores = values @ anchor
        lows, highs = np.sort(rng.choice(scores, (2, 4)), axis=0)
        top_k = TopKAccumulator(lows.copy(), highs, 6)
        for block in blocks:
            top_k.scan(block, anchor, block.ids % 5 > 0)
        windows, _, indices = top_k.entries()
        for window, (low, high) in enumerate(zip(lows, highs)):
            candidates = sorted(
                (-s, i) for s, i in zip(scores, ids) if low <= s <= high and i % 5
            )
            assert top_k.ids[indices[windows == window]].tolist() == [
                i for _, i in candidates[:6]
            ]


def test_search_prunes_most_cells_when_anchor_has_few_large_components():
    rng = np.random.default_rng(0)
    values = (rng.random((5000, 128)) ** 30 * 255).astype(np.int64)
    vectors = Vectors(np.arange(5000), np.zeros(5000), values)
    block = Block(vectors, vectors)
    full_score_range = np.array([[-SCORE_LIMIT], [SCORE_LIMIT]])
    ids, _ = block.search(values[0], np.ones(5000, bool), *full_score_range, 10)
    assert set(np.argsort(-(values @ values[0]))[:10]) <= set(ids)
    assert block.cells_read < values.size / 5


def test_rejects_invalid_config():
    for settings in ({"n_negatives": 0}, {"percent": (90, 30)}):
        with pytest.raises(ValueError):
            MiningConfig(**settings)
