"""Hard negative mining: find rows with a different label that score close to an anchor's positives.

The search is exact. Anchors are broadcast in batches of bounded size, so the corpus vectors are
never shuffled. Each task scans its rows in columnar blocks and emits only its local top k for each
window (a score range for one anchor).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorpool.llm.batches import Batches, map_batches
from motorpool.llm.bond import SCORE_LIMIT, Block, TopKAccumulator, Vectors
from motorpool.llm.workspace import workspace
from motorpool.operators.joins import union_by_name
from motorpool.operators.ranking import with_position
from motorpool.scratch import materialize, measure

_OUTPUT_SCHEMA = """anchor_id bigint, positive_id bigint, rank int, negative_id bigint,
    positive_score bigint, negative_score bigint"""


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. The last two attributes limit memory use and do not affect the result.

    Attributes:
        n_positives: The number of top-scoring rows with the same label to pair with each anchor.
        n_negatives: The number of negatives per anchor-positive pair.
        percent: The minimum and maximum score of a negative, as a percentage of the positive's.
            Lower-scoring rows are too easy, and higher-scoring ones are likely false negatives.
        scale: A component ``x`` is quantised to ``floor(scale * x)``, which makes all scores exact.
        wave_cells: The limit on both vector components and results per broadcast anchor batch.
        block_cells: The number of buffered components at which a task flushes a block.
    """

    n_positives: int = 5
    n_negatives: int = 10
    percent: tuple[int, int] = (30, 90)
    scale: int = 256
    wave_cells: int = 1 << 21
    block_cells: int = 1 << 20

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.scale, self.block_cells) < 1:
            raise ValueError("counts, sizes and the scale must be at least 1")
        if not 0 <= self.percent[0] <= self.percent[1] <= 100:
            raise ValueError("the per cent must be ascending, and between 0 and 100")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Find the top negatives for each anchor-positive pair in ``vec_id, embedding, label`` rows.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. A score
    is the inner product with the anchor. Rows are ranked by descending score, then ascending ID.

    A row is skipped if its ID, integer label, vector or any component is null, if a component is
    not finite, or if its scores could overflow 64 bits. Shorter vectors, including empty ones, are
    zero-padded. Duplicate rows count separately, but a row is never a positive for its own ID.
    Other columns are only used by ``is_anchor``. The result is empty if there are no anchors.
    """

    def select_valid(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "bigint(vec_id) vec_id", "bigint(label) label", "embedding"
        ).dropna()

    spark = embeddings.sparkSession
    with workspace(spark) as keep:
        batches = _iter_anchor_batches(
            select_valid(embeddings.where(is_anchor)), config
        )
        results = [
            keep(_mine_anchor_batch(select_valid(embeddings), batch, config))
            for batch in batches
            if len(batch.ids)
        ]
    return (
        union_by_name(results) if results else spark.createDataFrame([], _OUTPUT_SCHEMA)
    )


def _iter_anchor_batches(anchors: DataFrame, config: MiningConfig) -> Iterator[Vectors]:
    anchors, n_anchors, dim = measure(anchors, F.count("*"), F.max(F.size("embedding")))
    dim = dim or 1
    batch_size = max(
        1, config.wave_cells // max(dim, config.n_positives * config.n_negatives)
    )
    batches = [anchors] if n_anchors else []
    if n_anchors > batch_size:
        indexed = materialize(with_position(anchors, ["vec_id"]))
        starts = range(1, n_anchors + 1, batch_size)
        batches = (
            indexed.where(F.col("pos").between(pos, pos + batch_size - 1))
            for pos in starts
        )
    return (Vectors.quantise(batch.toArrow(), config.scale, dim) for batch in batches)


def _mine_anchor_batch(
    corpus: DataFrame, anchors: Vectors, config: MiningConfig
) -> DataFrame:
    """Scan for positives, then scan for negatives in windows derived from the positives' scores."""
    full_range = np.tile([-SCORE_LIMIT, SCORE_LIMIT], (len(anchors.ids), 1))
    all_indices = np.arange(len(anchors.ids))
    positives = _top_k_per_window(
        corpus, anchors, all_indices, full_range, True, config
    ).toArrow()
    positives = positives.sort_by([("window", "ascending"), ("rank", "ascending")])

    anchor_indices, (min_pct, max_pct) = positives["window"].to_numpy(), config.percent
    scores = positives["score"].to_pylist()
    bounds = [(-(-min_pct * score // 100), max_pct * score // 100) for score in scores]
    negatives = _top_k_per_window(
        corpus, anchors, anchor_indices, np.array(bounds, np.int64), False, config
    )
    pairs = {
        "window": np.arange(len(anchor_indices)),
        "anchor_id": anchors.ids[anchor_indices],
        "positive_id": positives["vec_id"],
        "positive_score": positives["score"],
    }
    pairs = F.broadcast(corpus.sparkSession.createDataFrame(pa.table(pairs)))
    return negatives.join(pairs, "window").selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _top_k_per_window(
    corpus: DataFrame,
    anchors: Vectors,
    anchor_indices: np.ndarray,
    bounds: np.ndarray,
    same_label: bool,
    config: MiningConfig,
) -> DataFrame:
    """Return ``window, rank, vec_id, score`` for the top k positives or negatives in each window.

    Args:
        anchor_indices: The index of each window's anchor, in ascending order.
        bounds: The minimum and maximum score of each window.
    """
    k = config.n_positives if same_label else config.n_negatives
    bc_anchors = corpus.sparkSession.sparkContext.broadcast(
        (tuple(anchors), anchor_indices, bounds)
    )

    def scan_partition(batches: Batches) -> Batches:
        vectors, anchor_indices, bounds = bc_anchors.value
        anchors = Vectors(*vectors)
        offsets = np.searchsorted(anchor_indices, np.arange(len(anchors.ids) + 1))
        accumulators = {
            anchor: TopKAccumulator(
                *bounds[offsets[anchor] : offsets[anchor + 1]].T.copy(), k
            )
            for anchor in np.unique(anchor_indices)
        }
        for block in _iter_blocks(batches, anchors, config):
            for anchor, top_k in accumulators.items():
                label_mask = block.labels == anchors.labels[anchor]
                candidates = (
                    label_mask & (block.ids != anchors.ids[anchor])
                    if same_label
                    else ~label_mask
                )
                top_k.scan(block, anchors.values[anchor], candidates)
        results = []
        for anchor, top_k in accumulators.items():
            windows, _, indices = top_k.entries()
            results.append(
                (offsets[anchor] + windows, top_k.ids[indices], top_k.scores[indices])
            )
        if results:
            yield pa.record_batch(
                list(np.hstack(results)), ["window", "vec_id", "score"]
            )

    # Each task contributes at most k rows per window.
    by_score = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    local_top_k = map_batches(
        corpus, scan_partition, "window bigint, vec_id bigint, score bigint"
    )
    ranked = local_top_k.withColumn("rank", F.row_number().over(by_score))
    global_top_k = materialize(ranked.where(f"rank <= {k}"))
    bc_anchors.destroy()
    return global_top_k


def _iter_blocks(
    batches: Batches, anchors: Vectors, config: MiningConfig
) -> Iterator[Block]:
    """Group rows into quantised blocks of the anchors' dimension, ignoring any extra components."""
    dim = anchors.values.shape[1]
    block_rows = max(1, config.block_cells // dim)

    def iter_tables() -> Iterator[pa.Table]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                buffer.append(batch[start : start + block_rows])
                n_bytes = sum(chunk.nbytes for chunk in buffer)
                if (
                    sum(map(len, buffer)) >= block_rows
                    or n_bytes >= 8 * config.block_cells
                ):
                    yield pa.Table.from_batches(buffer)
                    buffer = []
        if buffer:
            yield pa.Table.from_batches(buffer)

    quantised = (Vectors.quantise(table, config.scale, dim) for table in iter_tables())
    return (Block(vectors, anchors) for vectors in quantised if len(vectors.ids))
