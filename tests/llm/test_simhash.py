import random
from itertools import combinations

import pytest
import xxhash

from motorpool.llm import queries
from motorpool.llm.anchor_points import (
    COVERING_RADIUS,
    link_fingerprints,
    build_codeword_flip_masks,
)
from motorpool.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_each_bit_pattern_has_one_codeword_within_covering_radius():
    assert [len(masks) for masks in build_codeword_flip_masks(COVERING_RADIUS)] == [
        1
    ] * 32


def test_report_matches_all_pairs_comparison(spark, data_dir, tmp_path):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_dir / "sf0.001")
    ] + make_edge_case_rows()
    rows += [
        (300 + n, f"{generate_prose('base', 300)} {generate_prose(n, n % 7)}")
        for n in range(40)
    ]
    fingerprints = {row[0]: compute_reference_fingerprint(row[1]) for row in rows}
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(component))
        for doc_id, component in find_connected_components(
            fingerprints, close_pairs
        ).items()
    ]
    assert_same_rows(
        queries.near_duplicates(spark, write_corpus(tmp_path, rows)), expected
    )


def test_fingerprint_accumulates_bit_counts_across_chunks():
    text = "a b " * 40_000 + "c " * 70_000
    assert fingerprint(text.encode(), 4) % 2**64 == compute_reference_fingerprint(text)


@pytest.mark.parametrize(
    "max_distance, tile_rows", [(0, 8192), (3, 8192), (4, 8192), (4, 2)]
)
def test_connected_components_match_brute_force(spark, max_distance, tile_rows):
    rng = random.Random(max_distance)
    fingerprints = set()
    for n in range(330):
        centre = rng.getrandbits(64)
        candidate_bits = rng.sample(range(64), 64 if n < 300 else 12)
        bit_flips = [
            rng.sample(candidate_bits, rng.randint(3, 5))
            for _ in range(1 if n < 300 else 8)
        ]
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in bits)) - 2**63
            for bits in [[], *bit_flips]
        }
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = link_fingerprints(fingerprints_df, max_distance, tile_rows).collect()
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, close_pairs
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    fingerprints = [(1 << a | 1 << b,) for a, b in combinations(range(63), 2)]
    edges = link_fingerprints(
        make_df(spark, "fingerprint bigint", fingerprints), 4, 8192
    ).collect()
    assert len(edges) < 10 * len(fingerprints)
    assert (
        len(
            set(
                find_connected_components(
                    [value for value, in fingerprints], edges
                ).values()
            )
        )
        == 1
    )


def test_handles_edge_case_inputs(spark):
    rows = [
        (None, "a b"),
        (5, "A  B"),
        (5, "A  B"),
        (6, "a b"),
        (None, "c"),
        (7, None),
        (8, " "),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    expected = [(None, 5), (5, 5), (5, 5), (6, 5), (None, None), (7, 7), (8, 7)]
    assert_same_rows(find_near_duplicate_groups(docs).drop("fingerprint"), expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(5, "A  B"), (None, "c"), (7, None)]
    )
    assert find_near_duplicate_groups(corpus(spark, [])).count() == 0
