"""Hamming-distance similarity join on 64-bit fingerprints, using a covering code for blocking.

Based on Afrati et al. 2014, "Anchor-points algorithms for Hamming and edit distances using
MapReduce". Every word is within the covering radius of one codeword, its home anchor. Replicating
a word to all anchors within that radius plus the threshold co-locates it with each neighbour at
that neighbour's home anchor.

Covering all 64 bits would take over 100,000 replicas per fingerprint. However, two fingerprints
within distance d are within d / 2 in at least one half, so each half is covered separately, using
the perfect Hamming code on 31 of its bits. At distance 4, this gives 172 replicas per fingerprint
across 134 million anchors, and 1 pair in 390,000 is compared.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.llm.batches import Batches, map_whole_groups
from motorpool.operators.components import union_find
from motorpool.operators.joins import union_by_name
from motorpool.scratch import materialize

COVERING_RADIUS = 1
# Bit positions used by the code. In a codeword, the positions of the set bits XOR to zero.
_CODE_BITS = range(1, 32)
_SYNDROME_BITS = 5
_PAIR_BATCH_SIZE = 1 << 20
_EDGES_PER_TASK = 1 << 16
_SAMPLED_ROWS_PER_TILE = 128


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, rows_per_tile: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct ``fingerprint`` values within ``max_distance``.

    Each task reduces its matching pairs to a spanning forest. This preserves the connected
    components and avoids quadratic output for dense clusters.

    Args:
        rows_per_tile: Approximate per-task limit on an anchor's home rows and, separately, its
            probe rows. Skewed anchors are split into tiles so that every home/probe pair still
            shares a tile.
    """
    thresholds = (max_distance // 2, (max_distance - 1) // 2)

    def replicate(df: DataFrame) -> DataFrame:
        return union_by_name(
            _assign_to_anchors(df, half, t)
            for half, t in enumerate(thresholds)
            if t >= 0
        )

    # The sample is only used to size the tiles; it does not affect which pairs are compared.
    sample_modulus = max(1, rows_per_tile // _SAMPLED_ROWS_PER_TILE)
    skewed_anchors = (
        replicate(fingerprints.where(f"pmod(hash(fingerprint), {sample_modulus}) = 0"))
        .groupBy("anchor")
        .agg(
            F.expr(
                f"count_if(resident) * {sample_modulus} DIV {rows_per_tile} + 1 AS n_rows"
            ),
            F.expr(
                f"count_if(NOT resident) * {sample_modulus} DIV {rows_per_tile} + 1 AS n_columns"
            ),
        )
        .where("n_rows * n_columns > 1")
    )
    tiles_sql = """CASE WHEN n_rows IS NULL THEN array(0L)
        WHEN resident THEN sequence(row * n_columns, (row + 1) * n_columns - 1)
        ELSE sequence(column, n_rows * n_columns - 1, n_columns) END"""
    tiled = (
        replicate(fingerprints)
        .join(materialize(skewed_anchors), "anchor", "left")
        .withColumn("row", F.expr("pmod(xxhash64(fingerprint), n_rows)"))
        .withColumn("column", F.expr("pmod(xxhash64(fingerprint), n_columns)"))
        .selectExpr("*", f"explode({tiles_sql}) AS tile")
        .selectExpr("shiftleft(tile, 33) | anchor AS cell", "fingerprint", "resident")
    )
    build_forest = partial(_spanning_forest, max_distance=max_distance)
    return map_whole_groups(tiled, "cell", build_forest, "a bigint, b bigint")


def build_codeword_flip_masks(radius: int) -> list[list[int]]:
    """Return each syndrome's XOR masks to codewords within ``radius``, fewest bit flips first."""
    flip_masks = [[] for _ in range(1 << _SYNDROME_BITS)]
    for n_flips in range(radius + 1):
        for bits in combinations(_CODE_BITS, n_flips):
            flip_masks[reduce(xor, bits, 0)].append(sum(1 << bit for bit in bits))
    return flip_masks


def _syndrome(word: Column) -> Column:
    parity_masks = [
        sum(1 << bit for bit in _CODE_BITS if bit >> k & 1)
        for k in range(_SYNDROME_BITS)
    ]
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << k)
        for k, mask in enumerate(parity_masks)
    )


def _assign_to_anchors(fingerprints: DataFrame, half: int, threshold: int) -> DataFrame:
    """Emit a home row (``resident``) per fingerprint, plus a probe row for each anchor in range."""
    flip_masks = [
        [masks[0], *masks]
        for masks in build_codeword_flip_masks(COVERING_RADIUS + threshold)
    ]
    mask_lookup = F.from_json(F.lit(json.dumps(flip_masks)), "array<array<bigint>>")
    word = F.shiftright("fingerprint", 32 * half).bitwiseAND(
        sum(1 << bit for bit in _CODE_BITS)
    )
    masks = F.posexplode(F.get(mask_lookup, _syndrome(word))).alias("way", "step")
    return fingerprints.select("fingerprint", masks).select(
        (word.bitwiseXOR(F.col("step")) + (half << 32)).alias("anchor"),
        "fingerprint",
        F.expr("way = 0 AS resident"),
    )


def _spanning_forest(batches: Batches, max_distance: int) -> Batches:
    forest = empty_edges = pa.table(
        {"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)}
    )
    for home_values, probe_values in chain.from_iterable(
        map(_iter_candidate_pairs, batches)
    ):
        distance = np.bitwise_count((home_values ^ probe_values).view(np.uint64))
        is_match = (home_values < probe_values) & (distance <= max_distance)
        if is_match.any():
            new_edges = pa.table(
                {"a": home_values[is_match], "b": probe_values[is_match]}
            )
            components = union_find(
                pa.concat_tables([forest, new_edges])
            ).rename_columns(["a", "b"])
            forest = components.filter(pc.not_equal(components["a"], components["b"]))
        if len(forest) > _EDGES_PER_TASK:
            yield from forest.to_batches()
            forest = empty_edges
    yield from forest.to_batches()


def _iter_candidate_pairs(
    cells: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cross product of each cell's home and probe fingerprints in bounded chunks."""
    cell, fingerprint, is_home = (values.to_numpy(False) for values in cells.columns)
    home_values = fingerprint[is_home]
    probe_values = fingerprint[~is_home]
    probe_cells = cell[~is_home]
    starts = np.searchsorted(probe_cells, cell[is_home])
    counts = np.searchsorted(probe_cells, cell[is_home], "right") - starts
    split_points = np.flatnonzero(np.diff(np.cumsum(counts) // _PAIR_BATCH_SIZE)) + 1
    for home_chunk, start, count in zip(
        *(np.split(array, split_points) for array in (home_values, starts, counts))
    ):
        probe_indices = np.arange(count.sum()) + np.repeat(
            start - (np.cumsum(count) - count), count
        )
        yield np.repeat(home_chunk, count), probe_values[probe_indices]
