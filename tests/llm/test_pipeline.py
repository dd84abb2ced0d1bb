from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from motorpool.llm.mixing import MixConfig, mix_sources
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, records


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    benchmark_item = generate_prose("item", 30)
    clean = [(n, generate_prose(n, 400), "abcccaaa"[n % 8]) for n in range(48)]
    # The low-quality rows are synthetic, deliberately corrupted text.
    low_quality = [
        (100, "WIN!! CASH!! " * 50, "a"),
        (101, "la " * 200, "b"),
        (102, None, None),
    ]
    duplicates = [
        (110, generate_prose(1, 400), "c"),
        (111, generate_prose(2, 400) + " indeed", "a"),
        clean[3],
    ]
    contaminated = (
        120,
        f"{generate_prose('before', 99)} {benchmark_item} {generate_prose('after', 99)}",
        "b",
    )
    rows = [*clean, *low_quality, *duplicates, contaminated]
    folder = write_corpus(tmp_path, rows, [benchmark_item])

    docs, id_counts = with_conflicting_columns(corpus(spark, rows)), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == columns
        id_counts.append(
            Counter(row["doc_id"] for row in docs.select("doc_id").collect())
        )

    assert id_counts[0] == Counter(
        row[0] for row in [*clean, *duplicates, contaminated]
    )
    assert id_counts[1] == Counter([*range(48), 120])
    assert id_counts[2] == Counter(range(48))
    assert (
        set(id_counts[3]) == set(range(48))
        and id_counts[3].total() == 72
        and max(id_counts[3].values()) == 2
    )
    assert id_counts[4] == id_counts[3]


def test_pipeline_outputs_intact_texts_in_contiguous_shard_slots(spark, tmp_path):
    rows = [
        (n, generate_prose(n, 900), f"source {n % 2}") for n in range(90)
    ] + make_edge_case_rows()
    rows.append((None, generate_prose("nameless", 50), "c"))
    result = records(corpus_pipeline.run(spark, write_corpus(tmp_path, rows)))
    assert {(row["doc_id"], row["text"], row["source"]) for row in result} <= set(rows)
    assert {*range(90), None} <= {row["doc_id"] for row in result}
    for shard, n in Counter(row["shard"] for row in result).items():
        assert sorted(row["slot"] for row in result if row["shard"] == shard) == list(
            range(n)
        )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert result.columns == ["doc_id", "text", "source", "size", "shard", "slot"]
    assert result.count() == 0


def test_shards_preserve_mix_order(spark, tmp_path, monkeypatch):
    rows = [(n, generate_prose(n, 40), f"source {n % 3}") for n in range(120)]
    folder = write_corpus(tmp_path, rows)
    input_files = []
    orderings = []

    def shard_spy(spark, docs, folder):
        input_files.extend(
            Path(file.removeprefix("file:")) for file in docs.inputFiles()
        )
        return corpus_pipeline.shard(spark, docs, folder)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [corpus_pipeline.STAGES[3], ("shard", shard_spy)]
    )
    for seed in (1, 2):
        mix_config = MixConfig(block_words=100, shard_blocks=20, seed=seed)
        monkeypatch.setattr(corpus_pipeline, "RECIPE", mix_config)
        mixed_df = mix_sources(corpus(spark, rows), mix_config).select(
            "shard", "slot", "document.doc_id"
        )
        for result in (mixed_df, corpus_pipeline.run(spark, folder)):
            orderings.append(result.orderBy("shard", "slot").select("doc_id").collect())
    assert orderings[0] == orderings[1] != orderings[2] == orderings[3]
    assert len(input_files) > 2 and not any(file.exists() for file in input_files)


LONG_TEXT = generate_prose("long", 40_000)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, LONG_TEXT, "a"),
    *[(4, generate_prose(4, 80), None)] * 2,
]
EDGE_CASE_ROWS.append((None, generate_prose(5, 80), "b"))
EXPECTED_RETAINED_IDS = {
    "quality_classifier": [3, 4, 4, None],
    "simhash_near_dedup": [1, 3, 4, None],
    "decontamination": [1, 2, 3, 4, 4, None],
    "source_mixing": [3, 4, 4, None, None],
    "sharding": [1, 2, 3, 4, 4, None],
}


@pytest.mark.parametrize("name", EXPECTED_RETAINED_IDS)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, side_by_side, request, name
):
    folder = write_corpus(tmp_path, EDGE_CASE_ROWS, [generate_prose("item", 30)])
    rows_by_id = {row[0]: row for row in EDGE_CASE_ROWS}

    def check_stage(name):
        docs = with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS)).selectExpr(
            "*", "'mine' AS _metadata"
        )
        result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
        assert result.columns == docs.columns
        expected = [
            (*rows_by_id[doc_id], "mine") for doc_id in EXPECTED_RETAINED_IDS[name]
        ]
        assert_same_rows(result.select("doc_id", "text", "source", "key"), expected)

    side_by_side(request, check_stage)
