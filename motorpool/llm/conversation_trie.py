"""Build a prefix trie of conversations to find shared prefixes and measure deduplication savings.

The trie is built top-down in batches. A *branch* is the set of conversations that diverge from the
current trie at the same node with the same turn. A branch that fits in one task is inserted
directly into a z-fast trie. For a larger branch, a random sample is inserted first, and the
remaining conversations locate their exit nodes in it by fat binary search, in parallel. This splits
them into much smaller branches for the next batch. As the recursion unwinds, edges are expanded
into one node per turn, and each branch's totals are rolled up into its exit node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.llm.batches import flat_map_groups
from motorpool.llm.text import text_or_empty
from motorpool.llm.workspace import workspace
from motorpool.llm.zfast import DIGEST_BYTES, Totals, ZFastTrie, prefix_digests
from motorpool.operators.joins import union_by_name
from motorpool.scratch import materialize, measure
from motorpool.session import shuffle_partitions, task_rows

# Branches with this few turns are not worth splitting, even if they make up much of the table.
_SMALL_BRANCH_THRESHOLD = 1000
# An oversized branch's sample is replicated to each of its tasks, so it only gets this fraction of
# a task's capacity.
_FIRST_BATCH_FRACTION = 1 / 4

_TOTALS_COLUMNS = list(Totals._fields)
_NODE_COLUMNS = [
    "node",
    "parent",
    "conv_id",
    "depth",
    "parent_conv_id",
    *_TOTALS_COLUMNS[1:],
]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct conversation prefix.

    Attributes:
        nodes: One row per node, with the ``node`` and ``parent`` digests; ``depth``; ``conv_id``,
            the smallest id of a conversation with this prefix, whose turn at ``depth`` is the
            node's turn; ``parent_conv_id``; conversation, child and leaf counts; and
            ``saved_tokens``, the total size saved by deduplicating the turns in the node's
            subtree, including its own.
        ends: Maps each ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame


def digest_conversations(turns: DataFrame, size: Column | None = None) -> DataFrame:
    """Return one row per ``conv_id`` with the ``digest`` and ``size`` of each of its ``turns``.

    Turns are ordered by ``turn``, nulls first. A null ``role`` or ``text`` is treated as empty.
    Rows with the same turn number are all kept, including duplicates, and ordered by role and text.
    Rows with a null id and extra columns are ignored.

    Texts of any length are hashed in full before the shuffle, and are only shuffled for
    conversations with tied turn numbers. The result takes 50 bytes per turn.

    Args:
        size: The cost of a turn, such as its token count. Defaults to the text's UTF-8 byte length.
    """
    entries = _with_entry(turns, size)

    def collect_turns(df: DataFrame, *sort_cols: str) -> DataFrame:
        sorted_turns = F.sort_array(
            F.collect_list(F.struct(*sort_cols, "entry"))
        ).alias("listed")
        tied_sql = "size(array_distinct(listed.turn)) < size(listed) AS tied"
        return (
            df.groupBy("conv_id")
            .agg(sorted_turns)
            .selectExpr("conv_id", "listed.entry turns", tied_sql)
        )

    conversations, has_ties = measure(collect_turns(entries, "turn"), F.bool_or("tied"))
    if has_ties:
        tied_entries = entries.join(conversations.where("tied"), "conv_id", "left_semi")
        resolved = materialize(collect_turns(tied_entries, "turn", "role", "text"))
        conversations = conversations.where("NOT tied").union(resolved)
    return conversations.drop("tied")


def _with_entry(turns: DataFrame, size: Column | None = None) -> DataFrame:
    size = (
        F.octet_length(text_or_empty()) if size is None else F.coalesce(size, F.lit(0))
    )
    normalized = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
        size.cast("bigint").alias("size"),
    )
    digest_sql = f"left(sha2(concat(octet_length(role), ':', role, text), 256), {2 * DIGEST_BYTES})"
    return normalized.withColumn(
        "entry", F.expr(f"struct({digest_sql} AS digest, size)")
    )


def build_prefix_trie(conversations: DataFrame) -> PrefixTrie:
    """Build a prefix trie from the output of :func:`digest_conversations`.

    Conversations with no turns end at the root, and identical conversations end at the same node.
    Empty input produces no nodes, not even a root. Prefixes are compared by 128 bits of their
    SHA-256 digest. Regardless of prefix skew, a task holds at most ``spark.motorpool.taskRows``
    turns or a single conversation.
    """
    spark = conversations.sparkSession
    paths = conversations.selectExpr(
        "conv_id", "unhex(array_join(turns.digest, '')) AS path", "turns.size AS sizes"
    )
    terminal_nodes = paths.select("conv_id", _path_digest("path").alias("node"))
    distinct_paths = paths.groupBy("path", "sizes").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    with workspace(spark) as retain:
        distinct_paths, n_turns = measure(distinct_paths, F.sum(F.size("sizes")))
        partition_budget = 2 * (n_turns or 0) // shuffle_partitions(spark)
        max_turns = min(
            task_rows(spark), max(partition_budget, _SMALL_BRANCH_THRESHOLD)
        )
        # The initial trie contains only the root, so every path exits there.
        located = distinct_paths.withColumns(
            {"branch": _path_digest("''"), "top": F.lit(0), "exit": F.lit(0)}
        )
        return PrefixTrie(
            retain(_attach_branches(located.where("false"), located, max_turns)),
            terminal_nodes,
        )


def with_turns(
    nodes: DataFrame, conversations: DataFrame, turns: DataFrame
) -> DataFrame:
    """Add the ``role`` and full ``text`` of each node's turn. These are null only for the root.

    Together with the trie's ``ends``, the result represents every conversation while storing each
    shared prefix once. The join key includes ``conv_id``, so frequent texts do not become hot keys.

    Args:
        nodes: Any subset of the nodes of the trie built from ``conversations``.
        turns: The rows passed to :func:`digest_conversations` to produce ``conversations``.
    """
    turn_positions = conversations.selectExpr(
        "conv_id", "posexplode(turns.digest) AS (pos, digest)"
    )
    turn_positions = turn_positions.selectExpr("conv_id", "pos + 1L AS depth", "digest")
    join_keys = ["conv_id", "digest"]
    texts = (
        _with_entry(turns)
        .select("conv_id", "entry.digest", "role", "text")
        .dropDuplicates(join_keys)
    )
    nodes_with_digest = nodes.join(turn_positions, ["conv_id", "depth"], "left")
    return nodes_with_digest.join(texts, join_keys, "left").select(
        *nodes.columns, "role", "text"
    )


def _build_nodes(paths: DataFrame, max_turns: int) -> DataFrame:
    """Build the nodes for each ``branch`` of the distinct ``paths``, starting at depth ``top``."""
    paths = paths.withColumn(
        "lot", F.expr("shiftrightunsigned(xxhash64(branch, path), 1)")
    )
    branch_stats = paths.groupBy("branch").agg(
        F.sum(F.size("sizes")).alias("load"),
        F.count("*").alias("n"),
        F.min("lot").alias("lowest"),
    )
    oversized_branches = materialize(
        branch_stats.where(f"load > {max_turns} AND n > 1")
    )
    if oversized_branches.isEmpty():
        return _expand(paths)
    is_sampled_sql = (
        f"lot = lowest OR lot / {2.0**63} < {max_turns * _FIRST_BATCH_FRACTION} / load"
    )
    paths = paths.join(oversized_branches, "branch", "left").selectExpr(
        "*",
        f"load IS NULL OR {is_sampled_sql} AS is_first",
        f"ceil(load / {max_turns}) AS n_cells",
    )
    located = materialize(_find_exit_depths(paths.where("load IS NOT NULL")))
    return _attach_branches(paths.where("is_first"), located, max_turns)


def _find_exit_depths(paths: DataFrame) -> DataFrame:
    """Return each unsampled path with its ``exit`` depth in the trie of its branch's sample."""

    def locate_exits(group_key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        trie = ZFastTrie()
        for is_sampled, path, sizes, *other_values in rows:
            if is_sampled:
                trie.insert(path, sizes)
            else:
                yield group_key[0], path, sizes, *other_values, trie.locate(
                    prefix_digests(path)
                )[1]

    salt_sql = (
        "explode(IF(is_first, sequence(0, n_cells - 1), array(lot % n_cells))) AS cell"
    )
    salted = paths.selectExpr(
        "branch", salt_sql, "is_first", "path", "sizes", "top", *_TOTALS_COLUMNS[:2]
    )
    schema = """branch binary, path binary, sizes array<bigint>, top int, conv_id bigint,
        n_convs bigint, exit int"""
    return flat_map_groups(
        salted, ["branch", "cell"], F.desc("is_first"), locate_exits, schema
    )


def _attach_branches(
    inserted: DataFrame, located: DataFrame, max_turns: int
) -> DataFrame:
    """Build the nodes for ``inserted`` and attach the branches where ``located`` paths diverge."""
    diverging = located.where("size(sizes) > exit")
    branches = diverging.withColumns(
        {
            "top": F.expr("exit + 1"),
            "branch": _path_digest(_path_prefix_sql("exit + 1")),
        }
    )
    branch_nodes = materialize(_build_nodes(branches.drop("exit"), max_turns))
    branch_roots = branch_nodes.where("parent_conv_id IS NULL").drop("parent_conv_id")

    # Aggregate the branches of each exit node into a single path to that node in the upper trie.
    totals = branch_roots.groupBy("parent").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_children"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_leaves", "saved_tokens")),
    )
    exit_paths = diverging.selectExpr(
        "branch",
        "top",
        f"{_path_prefix_sql('exit')} AS path",
        "slice(sizes, 1, exit) AS sizes",
    )
    exit_paths = (
        exit_paths.distinct()
        .withColumn("parent", _path_digest("path"))
        .join(totals, "parent")
    )
    upper_nodes = materialize(
        _expand(
            union_by_name([inserted, located.where("size(sizes) = exit"), exit_paths])
        )
    )

    parents = upper_nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    return union_by_name(
        [
            upper_nodes,
            branch_nodes.where("parent_conv_id IS NOT NULL"),
            branch_roots.join(parents, "parent"),
        ]
    )


def _expand(paths: DataFrame) -> DataFrame:
    """Build a trie for each branch and expand it into one node per turn.

    Paths are inserted longest first to avoid storing a path that is a prefix of another.
    """

    def expand_branch(group_key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        trie = ZFastTrie()
        for path, sizes, *totals in rows:
            trie.insert(path, sizes, Totals(*totals))
        return trie.expand(group_key[1])

    total_exprs = (
        f"coalesce({name}, 0)" if name in paths.columns else "0L"
        for name in _TOTALS_COLUMNS
    )
    aliased_exprs = (
        f"{expr} AS {name}" for expr, name in zip(total_exprs, _TOTALS_COLUMNS)
    )
    paths_with_totals = paths.selectExpr(
        "branch", "top", "path", "sizes", *aliased_exprs
    )
    schema = "node binary, parent binary, depth bigint, parent_conv_id bigint"
    schema += "".join(f", {name} bigint" for name in _TOTALS_COLUMNS)
    nodes = flat_map_groups(
        paths_with_totals, ["branch", "top"], -F.size("sizes"), expand_branch, schema
    )
    return nodes.select(_NODE_COLUMNS)


def _path_prefix_sql(depth: str) -> str:
    return f"substring(path, 1, {DIGEST_BYTES} * ({depth}))"


def _path_digest(path: str) -> Column:
    """Hash the SQL expression ``path``.

    The result equals the last element of :func:`~motorpool.llm.zfast.prefix_digests`.
    """
    return F.expr(f"substring(unhex(sha2({path}, 256)), 1, {DIGEST_BYTES})")
