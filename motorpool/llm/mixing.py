"""Mix sources to target weights and shuffle the result for training.

Each source's documents are reshuffled every epoch, sampled up to the source's target and grouped
into blocks. A tree of hypergeometric draws allocates each source's exact block count across the
shards. Each shard takes a contiguous range of the permuted blocks and is shuffled independently.
All randomness comes from hashing the seed and data, so reruns and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.llm.hypergeometric import allocate_quotas
from motorpool.llm.prefix_sums import PrefixSums
from motorpool.llm.text import identity, pack_documents, words
from motorpool.llm.workspace import workspace
from motorpool.operators.joins import join_summary
from motorpool.scratch import materialize
from motorpool.session import shuffle_partitions


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    Attributes:
        weights: Positive source weights, with sources sorted by code point and nulls last. The
            weights are cycled if there are more sources than weights.
        budget: The size of the mix, as a multiple of the corpus size.
        max_epochs: The maximum number of times a document can be sampled. Any resulting shortfall
            is redistributed across the other sources by weight.
        block_words: The size in words of the blocks assigned to shards.
        shard_blocks: The maximum number of blocks per shard.
    """

    weights: Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_epochs: int = 2
    block_words: int = 8192
    shard_blocks: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.weights, default=0) <= 0 or self.budget < 0:
            raise ValueError(
                "weights must be positive, and the budget must not be negative"
            )
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise ValueError("epochs, blocks and shards must have a size of at least 1")


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix, without the document text.

    Attributes:
        documents: ``identity``, ``size`` in words and ``source_no`` of each distinct document.
        sources: ``source_no, source, weight, source_size, target``.
        draws: ``identity, epoch, shard, slot`` for each sampled occurrence of a document, and its
            global ``position`` in the mix.
    """

    documents: DataFrame
    sources: DataFrame
    draws: DataFrame


def plan_mix(docs: DataFrame, recipe: MixConfig = MixConfig()) -> MixPlan:
    """Plan how many times, and at which positions, each document appears in the mix.

    Documents are never split, regardless of length, so a source misses its target by at most half
    a document. Null is a valid source and a valid ID. Null and empty texts have no words and are
    never sampled. Rows are deduplicated on ``doc_id``, ``source`` and ``text``. Empty input
    produces an empty plan.
    """
    with workspace(docs.sparkSession) as keep:
        word_count = F.size(words()).cast("bigint").alias("size")
        sizes = materialize(docs.select(identity("source"), word_count).distinct())
        sources = keep(_compute_source_targets(sizes, recipe))
        source_ids = sources.select("source", "source_no")
        documents = keep(
            sizes.join(source_ids, F.expr("identity.source <=> source")).drop("source")
        )
        sampled = materialize(_sample_documents(documents, sources, recipe))
        blocks = _assign_blocks_to_shards(sampled, recipe)
        sharded = sampled.join(blocks, ["source_no", "block"]).select(
            "identity", "epoch", "shard"
        )
        return MixPlan(
            documents, sources, keep(_shuffle_within_shards(sharded, recipe))
        )


def mix_sources(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Sample and order the rows of ``docs`` according to :func:`plan_mix`.

    Returns ``shard``, the shuffled ``slot`` within it, ``epoch`` and a ``document`` struct with all
    input columns. Partitions follow the mix order, as do any files written from them.
    """
    rows = pack_documents(docs, "source").dropDuplicates(["identity"])
    draws = plan_mix(docs, recipe).draws
    n_partitions = shuffle_partitions(docs.sparkSession)
    partition_id = F.expr(f"int(position * {n_partitions} DIV {max(draws.count(), 1)})")
    partitioned = rows.join(draws, "identity").repartitionById(
        n_partitions, partition_id
    )
    ordered = partitioned.sortWithinPartitions("shard", "slot")
    return ordered.select("shard", "slot", "epoch", F.col("row").alias("document"))


def _shuffle_within_shards(sharded: DataFrame, recipe: MixConfig) -> DataFrame:
    """Shuffle each shard independently by sorting on seeded hashes. A shard can span many tasks."""
    hashes = (
        _seeded_hash(recipe, name, "identity", "epoch").alias(name)
        for name in ("slot", "tie")
    )
    indexed = _with_row_number(sharded, F.struct("shard", *hashes), "position")
    shard_starts = indexed.groupBy("shard").agg(F.min("position").alias("start"))
    return join_summary(indexed, shard_starts, "shard").selectExpr(
        "identity", "epoch", "shard", "position - start AS slot", "position"
    )


def _seeded_hash(recipe: MixConfig, salt: str, *columns: str) -> Column:
    return F.xxhash64(F.lit(recipe.seed), F.lit(salt), *columns)


def _with_row_number(df: DataFrame, sort_key: Column, output_col: str) -> DataFrame:
    """Add a zero-based row number ordered by ``sort_key``, which must be unique."""
    keyed = materialize(df.withColumns({"key": sort_key, "size": F.lit(1)}))
    ranked = PrefixSums.measure(keyed).apply(keyed)
    return materialize(
        ranked.select(*df.columns, F.col("rows_before").alias(output_col))
    )


def _compute_source_targets(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute targets by water-filling: raise words per unit of weight until the budget is used."""
    totals = sizes.groupBy("identity.source").agg(F.sum("size").alias("source_size"))
    nulls_last_key = F.struct(F.isnull("source").alias("missing"), "source")
    weights = F.lit([float(weight) for weight in recipe.weights])
    sources = _with_row_number(totals, nulls_last_key, "source_no").withColumn(
        "weight", F.get(weights, (F.col("source_no") % len(recipe.weights)).cast("int"))
    )
    capacity = F.col("source_size") * float(recipe.max_epochs)
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * level >= capacity
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * recipe.budget
            - F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or uncapped_weight is None:
            return sources.withColumn(
                "target", F.least(F.col("weight") * level, capacity)
            )
        level = max(level, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _sample_documents(
    documents: DataFrame, sources: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Concatenate each source's epochs and select documents while the running size fits its target.

    The remaining document that best fills the gap is added too, unless it would increase the error.
    """
    candidates = materialize(
        documents.where("size > 0")
        .join(
            sources.where("target > 0").select("source_no", "source_size", "target"),
            "source_no",
        )
        .selectExpr(
            "*", "explode(sequence(0, int(ceil(target / source_size)) - 1)) AS epoch"
        )
        .withColumn("lot", _seeded_hash(recipe, "order", "identity", "epoch"))
        .withColumn("key", F.struct("source_no", "epoch", "lot"))
    )
    cumulative = PrefixSums.measure(candidates).apply(candidates, F.col("identity"))
    source_starts = cumulative.groupBy("source_no").agg(
        F.min("size_before").alias("source_start")
    )
    with_offsets = materialize(
        join_summary(cumulative, source_starts, "source_no")
        .withColumn("start", F.expr("size_before - source_start"))
        .select("identity", "epoch", "source_no", "start", "size", "target")
    )
    fits_target = F.expr("start + size <= target")
    cutoffs = (
        with_offsets.where(~fits_target)
        .groupBy("source_no")
        .agg(F.min("start").alias("end"))
    )
    best_fit_docs = (
        join_summary(with_offsets.where(~fits_target), cutoffs, "source_no")
        .where("end + size / 2 <= target")
        .groupBy("source_no", "end")
        .agg(
            F.expr(
                "min(struct(abs(end + size - target), start, identity, epoch)) AS best"
            )
        )
        .selectExpr("best.identity", "best.epoch", "source_no", "end AS start")
    )
    sampled = (
        with_offsets.where(fits_target)
        .select(best_fit_docs.columns)
        .union(best_fit_docs)
    )
    return sampled.withColumn("block", F.expr(f"start DIV {recipe.block_words}")).drop(
        "start"
    )


def _assign_blocks_to_shards(sampled: DataFrame, recipe: MixConfig) -> DataFrame:
    """Assign a ``shard`` to each ``source_no, block`` pair."""
    blocks = sampled.select("source_no", "block").distinct()
    sort_hash = _seeded_hash(recipe, "block", "source_no", "block").alias("lot")
    permuted = _with_row_number(
        blocks, F.struct("source_no", sort_hash, "block"), "item"
    )
    quotas = permuted.groupBy(F.col("source_no").alias("colour")).agg(
        F.min("item").alias("first"), F.count("*").alias("n")
    )
    allocations = allocate_quotas(quotas, recipe.shard_blocks, recipe.seed)
    item_shards = allocations.selectExpr(
        "shard", "explode(sequence(first, first + n - 1)) AS item"
    )
    return permuted.join(materialize(item_shards), "item").drop("item")
