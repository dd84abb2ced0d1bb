"""Tests for the conversation prefix trie. Inline chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motorpool.llm import conversation_trie
from motorpool.llm.conversation_trie import (
    digest_conversations,
    build_prefix_trie,
    with_turns,
)
from motorpool.llm.queries import trie_report
from motorpool.llm.tables import read_turns
from motorpool.llm.zfast import (
    DIGEST_BYTES,
    ZFastTrie,
    two_fattest_number,
    prefix_digests,
)
from tests.llm.corpora import read_sample_rows
from tests.support import assert_same_rows, make_df, records

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def group_conversations(rows):
    conversations = defaultdict(list)
    normalized = [
        (c, n is not None, n or 0, role or "", text or "") for c, n, role, text in rows
    ]
    for conv_id, *_, role, text in sorted(
        row for row in normalized if row[0] is not None
    ):
        conversations[conv_id].append((role, text))
    return conversations


def build_trie_brute_force(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    internal, nodes = set(parents), []
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        end_ids = ",".join(str(c) for c in ids if len(conversations[c]) == len(prefix))
        saved_bytes = sum(
            (len(ids_by_prefix[p]) - 1) * len(p[-1][1].encode()) for p in subtree if p
        )
        position = (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        counts = (
            len(ids),
            parents.count(prefix),
            sum(other not in internal for other in subtree),
        )
        nodes.append(
            (
                *position,
                *counts,
                saved_bytes,
                hashlib.sha256(end_ids.encode()).hexdigest(),
            )
        )
    return nodes


def to_turn_rows(conversations):
    return [
        (c, n, "user", text)
        for c, turns in conversations
        for n, text in enumerate(turns)
    ]


def assert_matches_brute_force(spark, rows):
    turns = make_df(spark, TURN_SCHEMA, rows).selectExpr(
        "*", "1 AS size", "1 AS entry", "1 AS path"
    )
    assert_same_rows(
        trie_report(digest_conversations(turns)),
        build_trie_brute_force(group_conversations(rows)),
    )


def path(letters):
    return b"".join(letter.encode() * DIGEST_BYTES for letter in letters)


def test_two_fattest_number_has_most_trailing_zeros():
    for high in range(1, 70):
        for low in range(high):
            assert two_fattest_number(low, high) == max(
                range(low + 1, high + 1), key=lambda n: n & -n
            )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(["a", "b", "aaaaa"]), max_size=8).map("".join))
)
def test_fat_binary_search_finds_longest_common_prefix(words):
    trie, prefixes = ZFastTrie(), {""}
    for word in words:
        prefix_length = max(n for n in range(len(word) + 1) if word[:n] in prefixes)
        assert trie.locate(prefix_digests(path(word)))[1] == prefix_length
        trie.insert(path(word), [1] * len(word))
        prefixes |= {word[: n + 1] for n in range(len(word))}
    assert len(trie.by_handle) <= 2 * len(words)


def test_search_uses_logarithmic_handle_lookups():
    probes = []

    class RecordingDict(dict):
        def get(self, key):
            probes.append(key)
            return super().get(key)

    trie = ZFastTrie()
    for length in range(500):
        trie.insert(path("a" * length + "b"), [1] * (length + 1))
    trie.by_handle = RecordingDict(trie.by_handle)
    assert trie.locate(prefix_digests(path("a" * 333 + "c" * 170)))[1] == 333
    assert len(probes) <= 9


def test_matches_brute_force_on_sample_data(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    rows = [
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    ]
    report = trie_report(digest_conversations(read_turns(spark, sample_dir)))
    assert_same_rows(report, build_trie_brute_force(group_conversations(rows)))


def test_with_turns_round_trips_all_conversations(spark):
    rng = random.Random(4)
    texts = ["ok", "né", "", None, "long " * 20_000]
    rows = to_turn_rows(
        (c, rng.choices(texts, k=rng.randrange(1, 6))) for c in range(60)
    )
    rows += [
        (60, None, None, "b"),
        (60, 1, "bot", "a"),
        (60, 1, "", "z"),
        (None, 0, "", "a"),
    ]
    rows += rows[:3]
    turns = make_df(spark, TURN_SCHEMA, rows).selectExpr(
        "*", "1 AS digest", "1 AS depth"
    )
    conversations = digest_conversations(turns)
    trie = build_prefix_trie(conversations)
    node_rows = records(with_turns(trie.nodes, conversations, turns))
    nodes = {node["node"]: node for node in node_rows}

    def rebuild_prefix(digest):
        node = nodes[digest]
        return (
            [*rebuild_prefix(node["parent"]), (node["role"], node["text"])]
            if node["depth"]
            else []
        )

    assert len(nodes) == len(node_rows) < len(rows)
    assert {
        end["conv_id"]: rebuild_prefix(end["node"]) for end in records(trie.ends)
    } == group_conversations(rows)
    assert [node["depth"] for node in node_rows if node["text"] is None] == [0]
    assert with_turns(
        trie.nodes.limit(0), conversations.limit(0), turns.limit(0)
    ).isEmpty()


def test_skewed_branches_are_inserted_in_bounded_batches(
    spark, limit_task_rows, monkeypatch
):
    rng = random.Random(3)
    conversations = [
        ["be kind", "hi"] * (n % 4 > 0)
        + rng.choices(["ok", "né", ""], k=rng.randrange(1, 7))
        for n in range(240)
    ]
    conversations += [conversations[1]] * 100
    ids = rng.sample(range(-50_000, 50_000), len(conversations))
    original_expand = conversation_trie._expand
    max_branch_sizes = []

    def spy_expand(paths):
        nodes = original_expand(paths)
        max_branch_sizes.append(
            paths.groupBy("branch").count().agg(F.max("count")).first()[0] or 0
        )
        return nodes

    monkeypatch.setattr(conversation_trie, "_expand", spy_expand)
    limit_task_rows(100)
    assert_matches_brute_force(spark, to_turn_rows(zip(ids, conversations)))
    assert len(max_branch_sizes) > 2 and max(max_branch_sizes) <= 100


def test_handles_edge_case_turns(spark):
    long_text = "é" * 500_000
    rows = [
        *[(1, None, None, None), (1, 5, "user", long_text), (1, 7, "bot", "a")],
        *[(2, -3, "", ""), (2, 0, "user", long_text), (2, 1, "bo", "ta")],
        *[(3, 0, "", ""), (3, 1, "user", long_text + ".")],
        *[(4, 0, "user", text) for text in "dcbaa"],
        *[(5, n, "user", text) for n, text in enumerate("aabcd")],
        *[
            (2**63 - 1, None, "x", "b"),
            (2**63 - 1, None, "x", "a"),
            (None, 0, "user", "lost"),
        ],
    ]
    assert_matches_brute_force(spark, rows)


def test_conversations_without_turns_end_at_root(spark):
    conversations = digest_conversations(
        make_df(spark, TURN_SCHEMA, to_turn_rows([(7, "a"), (3, "b")]))
    )
    empty_conversations = conversations.withColumn("turns", F.slice("turns", 1, 0))
    assert_same_rows(
        trie_report(empty_conversations), build_trie_brute_force({3: [], 7: []})
    )


def test_empty_input_produces_no_nodes(spark):
    assert_matches_brute_force(spark, [])


def test_turns_can_be_weighted_by_token_count(spark):
    turns = make_df(
        spark,
        TURN_SCHEMA,
        to_turn_rows([(1, ["a b c", "d"]), (2, ["a b c"]), (3, ["a b c"])]),
    )
    trie = build_prefix_trie(digest_conversations(turns, F.size(F.split("text", " "))))
    assert_same_rows(trie.nodes, [(0, 6), (1, 6), (2, 0)], ["depth", "saved_tokens"])
    end_nodes = trie.ends.join(trie.nodes.select("node", "depth"), "node")
    assert_same_rows(end_nodes, [(1, 2), (2, 1), (3, 1)], ["conv_id", "depth"])
