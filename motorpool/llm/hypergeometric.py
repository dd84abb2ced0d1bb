"""Randomly allocate exact quotas to shards using a tree of multivariate hypergeometric draws."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Beyond this many standard deviations, probabilities are negligible in double precision.
_MAX_STD_DEVS = 9
_LEVELS_PER_STAGE = 6
_MIN_GROUP_SIZE = 256


def allocate_quotas(quotas: DataFrame, max_shard_size: int, seed: int) -> DataFrame:
    """Assign item ranges from each category to shards, returning ``shard, colour, first, n``.

    In ``quotas``, each ``colour`` (a zero-based category index) has ``n`` items starting at
    ``first``. Every item is assigned exactly once. Shard sizes are at most ``max_shard_size`` and
    differ by at most one, and categories are distributed as in a global random shuffle. Each tree
    node is a range of shards and their items. It samples the items for its left child, and the
    right child gets the remainder.

    To avoid storing every category in one row, a node has one row per group of categories. Each
    row computes the same split across groups, then splits its own group's share across categories.
    """
    n_categories = (quotas.agg(F.max("colour")).first()[0] or 0) + 1
    group = F.expr(
        f"int(colour DIV {max(_MIN_GROUP_SIZE, math.isqrt(n_categories))}) AS group"
    )
    group_counts = dict(quotas.groupBy(group).sum("n").collect())
    totals = [
        group_counts.get(group_id, 0)
        for group_id in range(max(group_counts, default=0) + 1)
    ]
    n_shards = max(1, math.ceil(sum(totals) / max_shard_size))
    members = F.expr("sort_array(collect_list(struct(colour, first, n))) AS members")
    nodes = (
        quotas.groupBy(group)
        .agg(members)
        .withColumn("totals", _long_array_literal(totals))
    )
    nodes = nodes.selectExpr("0 AS low", f"{n_shards} AS high", "*")

    def shard_offset(shard_col: str) -> Column:
        return F.expr(
            f"CAST({shard_col} AS DECIMAL(10)) * {sum(totals)} DIV {n_shards}"
        )

    def build_child_sql(low: str, high: str, total: str, first: str, n: str) -> str:
        member = f"named_struct('colour', m.colour, 'first', {first}, 'n', {n})"
        return f"""named_struct('low', {low}, 'high', {high},
            'totals', zip_with(totals, by_group, (n, gone) -> {total}),
            'members', filter(zip_with(members, drawn, (m, gone) -> {member}), m -> m.n > 0))"""

    left = build_child_sql("low", "middle", "gone", "m.first", "gone")
    right = build_child_sql(
        "middle", "high", "n - gone", "m.first + gone", "m.n - gone"
    )
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("low", "group")
        node_seed = F.xxhash64(F.lit(seed), "low", "high")
        n_left = shard_offset("middle") - shard_offset("low")
        group_draws = (
            sample_multivariate_hypergeometric(F.col("totals"), n_left, node_seed)
            if totals[1:]
            else F.array(n_left)
        )
        group_seed = F.xxhash64(F.lit(seed), "low", "high", "group")
        category_draws = sample_multivariate_hypergeometric(
            F.col("members.n"), F.expr("by_group[group]"), group_seed
        )
        nodes = (
            nodes.withColumn("middle", F.expr("int((low + high + 1) DIV 2)"))
            .withColumn("by_group", group_draws)
            .withColumn("drawn", category_draws)
            .selectExpr("group", f"inline(array({left}, {right}))")
            .where("size(members) > 0")
        )
    return nodes.selectExpr("low AS shard", "inline(members)").where("n > 0")


def sample_multivariate_hypergeometric(
    counts: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample ``n_draws`` items without replacement and return the count for each category.

    Each category is sampled in turn, with a univariate draw against all remaining categories.
    """
    zero = F.lit(0).cast("bigint")
    initial = F.struct(
        F.aggregate(counts, zero, lambda total, count: total + count).alias("items"),
        n_draws.cast("bigint").alias("draws"),
        F.array().cast("array<bigint>").alias("drawn"),
    )

    def sample_category(state: Column, count: Column) -> Column:
        uniform = _hash_to_uniform(F.xxhash64(seed, F.size(state["drawn"])))
        draws_left = state["draws"] - F.coalesce(
            F.try_element_at(state["drawn"], F.lit(-1)), zero
        )
        n_sampled = hypergeometric_quantile(
            count, state["items"] - count, draws_left, uniform
        )
        return F.struct(
            (state["items"] - count).alias("items"),
            draws_left.alias("draws"),
            F.array_append(state["drawn"], n_sampled).alias("drawn"),
        )

    return F.aggregate(counts, initial, sample_category, lambda state: state["drawn"])


def hypergeometric_quantile(
    n_good: Column, n_bad: Column, n_draws: Column, q: Column
) -> Column:
    """Return the number of good items drawn at quantile ``q`` (the hypergeometric inverse CDF).

    The PMF is computed from the ratio of consecutive terms, which avoids factorials. The first
    pass computes the normalising constant, and the second finds the quantile.
    """
    population = F.greatest(n_good + n_bad, F.lit(1))
    mean = n_draws * (n_good / population)
    margin = _MAX_STD_DEVS * (
        F.sqrt(mean * (n_bad / population) * (1 - n_draws / population)) + 1
    )
    k_min = F.greatest(F.floor(mean - margin), n_draws - n_bad, F.lit(0))
    support = F.sequence(k_min, F.least(F.ceil(mean + margin), n_good, n_draws))
    initial = F.struct(
        F.lit(1.0).alias("mass"), F.lit(0.0).alias("sum"), k_min.alias("outcome")
    )

    def accumulate_mass(threshold: Column) -> Column:
        def step(state: Column, k: Column) -> Column:
            ratio = (n_good - k) / (k + 1) * (n_draws - k) / (n_bad - n_draws + k + 1)
            return F.struct(
                (state["mass"] * ratio).alias("mass"),
                (state["sum"] + state["mass"]).alias("sum"),
                F.when(state["sum"] <= 0, k)
                .otherwise(state["outcome"])
                .alias("outcome"),
            )

        return F.aggregate(support, initial.withField("sum", -threshold), step)

    return accumulate_mass(q * accumulate_mass(F.lit(0.0))["sum"])["outcome"]


def _hash_to_uniform(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 11) / float(1 << 53)


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")
