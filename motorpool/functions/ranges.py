"""Approximate integer sets with a few ranges. Unlike joins, range filters push down to scans."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Inclusive lower and upper bounds.
Range = tuple[int, int]

_MAX_RANGES = 16


def covering_ranges(lows: Sequence[int], highs: Sequence[int]) -> list[Range]:
    """Merge ranges into at most ``_MAX_RANGES`` sorted ranges, splitting at the widest gaps."""
    if not len(lows):
        return []
    order = np.argsort(lows)
    lows = np.asarray(lows)[order]
    running_max = np.maximum.accumulate(np.asarray(highs)[order])
    gaps = lows[1:].astype(float) - running_max[:-1]
    widest_indices = np.argsort(-gaps, kind="stable")[: _MAX_RANGES - 1]
    splits = np.sort(widest_indices[gaps[widest_indices] > 2])
    return list(
        zip(lows[[0, *(splits + 1)]].tolist(), running_max[[*splits, -1]].tolist())
    )


def overlaps_ranges_sql(low: str, high: str, ranges: Sequence[Range]) -> str:
    """Build a SQL predicate that tests whether ``[low, high]`` overlaps any of the ranges."""
    return (
        " OR ".join(f"{high} >= {start}L AND {low} <= {end}L" for start, end in ranges)
        or "false"
    )
