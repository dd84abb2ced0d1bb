"""Branch and bound on vertically decomposed vectors (BOND; de Vries, Mamoulis, Nes, Kersten 2002).

A block stores each dimension as a column. A search accumulates dot products column by column,
starting with the anchor's largest-magnitude dimensions. The min/max statistics of the unread
columns bound each row's final score, and rows that can no longer reach the top k of any score
range are pruned.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Exclusive upper bound on squared norms, and thus on scores. Sums of a few bounds still fit int64.
SCORE_LIMIT = 1 << 60

# Prune whenever the gap between the score bounds shrinks to these fractions of its initial size.
_PRUNING_CHECKPOINTS = np.array([1 / 4, 1 / 16, 1 / 64, 0])
# Scan full columns while more than this fraction of the rows are still candidates.
_DENSITY_THRESHOLD = 1 / 8


class Vectors(NamedTuple):
    """Integer vectors, one per row of ``values``, with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    @classmethod
    def quantise(cls, table: pa.Table, scale: int, n_dims: int) -> Vectors:
        """Quantise embeddings as ``floor(scale * x)``, truncated or zero-padded to ``n_dims``.

        Drops rows that have a null or non-finite component, or whose squared norm reaches
        ``SCORE_LIMIT``.
        """
        embeddings = table["embedding"].combine_chunks()
        lengths = pc.list_value_length(embeddings).to_numpy()
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        dim_indices = np.arange(len(row_indices)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        with np.errstate(over="ignore", invalid="ignore"):
            flat = np.floor(
                embeddings.flatten().cast(pa.float64()).to_numpy(False) * scale
            )
            is_valid = np.bincount(row_indices, flat * flat, len(lengths)) < SCORE_LIMIT
        mask = is_valid[row_indices] & (dim_indices < n_dims)
        values = np.zeros((len(lengths), n_dims), np.int64)
        values[row_indices[mask], dim_indices[mask]] = flat[mask]
        return cls(
            table["vec_id"].to_numpy()[is_valid],
            table["label"].to_numpy()[is_valid],
            values[is_valid],
        )


class Block:
    """A non-empty block of vectors in columnar layout, with one column per dimension."""

    def __init__(self, vectors: Vectors, anchors: Vectors) -> None:
        self.ids = vectors.ids
        self.labels = vectors.labels
        self._extremes = np.stack(
            [vectors.values.min(axis=0), vectors.values.max(axis=0)]
        )
        max_abs = np.maximum(np.abs(self._extremes).max(axis=0), 1).astype(float)
        score_bound = np.maximum(np.abs(anchors.values).max(axis=0), 1) @ max_abs
        self._type = np.int32 if score_bound < 1 << 29 else np.int64
        self._can_bound = score_bound < SCORE_LIMIT
        self._columns = np.ascontiguousarray(vectors.values.T, self._type)
        self.cells_read = 0

    def search(
        self,
        anchor: np.ndarray,
        eligible: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and exact scores for a superset of each score range's top ``k``, with ties.

        Args:
            eligible: Boolean mask of the rows that may be returned.
            lows: Inclusive lower bound of each score range.
            highs: Inclusive upper bound of each score range.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        weights = anchor[order]
        min_remaining, max_remaining = self._unread_bounds(order, weights)
        bound_gap = max_remaining - min_remaining
        checkpoints = np.searchsorted(
            -bound_gap, -bound_gap[0] * _PRUNING_CHECKPOINTS
        ).tolist()
        weights = weights.astype(self._type)
        candidates = np.flatnonzero(eligible)
        scores = np.zeros(len(candidates), self._type)
        for start, stop in zip([0, *checkpoints], checkpoints):
            if start < stop and len(candidates):
                scores += self._contribution(
                    order[start:stop], weights[start:stop], candidates
                )
                mask = _top_k_candidate_mask(
                    scores, min_remaining[stop], max_remaining[stop], lows, highs, k
                )
                candidates = candidates[mask]
                scores = scores[mask]
        # Any columns still unread contribute the same constant to every row.
        return (
            self.ids[candidates],
            scores.astype(np.int64) + min_remaining[checkpoints[-1]],
        )

    def _unread_bounds(self, order: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return lower and upper bounds on the score contribution of each suffix of ``order``."""
        bounds = np.zeros((2, len(order) + 1), np.int64)
        if self._can_bound:
            weighted_extremes = self._extremes[:, order] * weights
            dim_bounds = np.where(
                weights < 0, weighted_extremes[::-1], weighted_extremes
            )
            bounds[:, :-1] = np.cumsum(dim_bounds[:, ::-1], axis=1)[:, ::-1]
        else:
            bounds[:, :-1] = [[-SCORE_LIMIT], [SCORE_LIMIT]]
        return bounds

    def _contribution(
        self, dims: np.ndarray, weights: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        is_dense = len(candidates) > _DENSITY_THRESHOLD * len(self.ids)
        cells = (
            self._columns[dims]
            if is_dense
            else self._columns[dims[:, None], candidates]
        )
        self.cells_read += cells.size
        sums = np.einsum("d,dn->n", weights, cells)
        return sums[candidates] if is_dense else sums


def _top_k_candidate_mask(
    partial_scores: np.ndarray,
    min_remaining: int,
    max_remaining: int,
    lows: np.ndarray,
    highs: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a mask of the rows that can still reach the top ``k`` of at least one score range."""
    sorted_scores = np.sort(partial_scores)
    kth_index = np.searchsorted(sorted_scores, highs - max_remaining, "right") - k
    kth_lower_bound = (
        sorted_scores[np.maximum(kth_index, 0)].astype(np.int64) + min_remaining
    )
    thresholds = np.where(kth_index >= 0, np.maximum(lows, kth_lower_bound), lows)
    limits = np.clip(
        [thresholds - max_remaining, highs - min_remaining],
        sorted_scores[0] - 1,
        sorted_scores[-1] + 1,
    )
    lower, upper = limits.astype(partial_scores.dtype)[:, :, None]
    return ((partial_scores >= lower) & (partial_scores <= upper)).any(axis=0)


class TopKAccumulator:
    """Running top ``k`` rows per score range for one anchor, with ties broken by smallest id."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int) -> None:
        self.lows, self.highs, self.k = lows, highs, k
        self.ids = self.scores = np.empty(0, np.int64)

    def scan(self, block: Block, anchor: np.ndarray, eligible: np.ndarray) -> None:
        """Search ``block`` and merge the results into the running top ``k``.

        Once a range has ``k`` rows, its lower bound is raised to the k-th score so that later
        blocks prune more rows.
        """
        ids, scores = block.search(anchor, eligible, self.lows, self.highs, self.k)
        ids = np.concatenate([self.ids, ids])
        scores = np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))
        self.ids, self.scores = ids[order], scores[order]
        range_indices, ranks, positions = self.entries()
        is_kth = ranks == self.k - 1
        self.lows[range_indices[is_kth]] = self.scores[positions[is_kth]]
        in_top_k = np.bincount(positions, minlength=len(order)) > 0
        self.ids, self.scores = self.ids[in_top_k], self.scores[in_top_k]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each entry's range index, 0-based rank, and position in ``ids`` and ``scores``."""
        negated_scores = -self.scores
        positions = np.searchsorted(negated_scores, -self.highs)[:, None] + np.arange(
            self.k
        )
        in_range = (
            positions < np.searchsorted(negated_scores, -self.lows, "right")[:, None]
        )
        return *np.nonzero(in_range), positions[in_range]
