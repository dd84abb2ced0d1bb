import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from motorpool.llm import queries
from motorpool.llm.prefix_sums import PrefixSums
from motorpool.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records


def assign_shards_sequentially(rows, n_shards):
    sizes = sorted((row[0], len((row[1] or "").encode()) + 8) for row in rows)
    total_size = sum(size for _, size in sizes)
    offset = 0
    shard_counts = Counter()
    for doc_id, size in sizes:
        shard = (2 * offset + size) * n_shards // (2 * total_size)
        yield doc_id, size, shard, shard_counts[shard]
        offset += size
        shard_counts[shard] += 1


def test_sample_manifest_has_balanced_shards(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir / "sf0.01")
    }
    manifest = records(queries.shard_manifest(spark, data_dir / "sf0.01"))
    expected = [
        (doc_id, size, zlib.crc32(texts[doc_id].encode()), "bytes", shard, slot, None)
        for doc_id, size, shard, slot in assign_shards_sequentially(texts.items(), 24)
    ]
    assert_same_rows(manifest, expected)
    sizes = [row["size"] for row in manifest]
    for shard in range(24):
        shard_size = sum(row["size"] for row in manifest if row["shard"] == shard)
        assert abs(shard_size - sum(sizes) / 24) <= max(sizes)


@pytest.mark.parametrize("n_shards, partitions", [(1, 1), (7, 16), (500, 5)])
def test_shard_assignment_is_independent_of_partition_count(
    spark, configure, n_shards, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    rows = [
        (n * 7 % 101, generate_prose(n, n * 9)) for n in range(101)
    ] + make_edge_case_rows()
    result = assign_shards(corpus(spark, rows), n_shards).select(
        "doc_id", "size", "shard", "slot"
    )
    assert_same_rows(result, list(assign_shards_sequentially(rows, n_shards)))


def test_parallel_shard_writes_preserve_order(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 12})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [generate_prose(n, 30) for n in range(50)]
    write_shards(
        assign_shards(corpus(spark, texts), 4, -F.col("doc_id")), str(tmp_path / "out")
    )
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    assert len({file.parent for file in files}) == 4 and len(files) >= 12
    actual_texts = [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ]
    assert actual_texts == texts[::-1]


def test_duplicates_with_equal_sort_keys_are_spread_across_ranges(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": 4})
    original_measure = PrefixSums.measure
    range_counts = []

    def measure_spy(sizes_df):
        prefix_sums = original_measure(sizes_df)
        range_counts.append(sizes_df.select(F.size(prefix_sums.ranges)).first()[0])
        return prefix_sums

    monkeypatch.setattr(PrefixSums, "measure", measure_spy)
    result = assign_shards(
        corpus(spark, [(n, "same", "a") for n in range(80)]), 2, F.col("source")
    )
    assert_same_rows(result.select("shard", "slot"), [divmod(n, 40) for n in range(80)])
    assert range_counts == [4]


def test_handles_edge_case_inputs(spark, tmp_path):
    docs = with_conflicting_columns(
        corpus(spark, [(1, "a"), (1, "a"), (None, "b"), (2, "c")])
    )
    result = assign_shards(docs, 2)
    assert result.columns == docs.columns
    expected = [
        (None, 0, 0, "mine"),
        (1, 0, 1, "mine"),
        (1, 1, 0, "mine"),
        (2, 1, 1, "mine"),
    ]
    assert_same_rows(result.select("doc_id", "shard", "slot", "key"), expected)
    assert assign_shards(corpus(spark, []), 3).count() == 0
    write_shards(assign_shards(corpus(spark, []), 3), str(tmp_path / "out"))
    assert (tmp_path / "out").exists() and not list(tmp_path.glob("out/shard=*"))
