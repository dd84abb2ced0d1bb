"""Split texts so that identical windows always fall in segments with the same minimizer.

A window's minimizer is the smallest hash of the n-grams it contains, so it depends only on the
window's content. Consecutive windows usually share a minimizer, and each such run is a segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# The number of windows hashed per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
# In periodic text the minimizer never changes, so runs are split within twice this many windows.
_LONG_RUN_THRESHOLD = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Runs of consecutive windows that share a minimizer.

    Attributes:
        text: The index of the source text.
        start: The offset of the first window in that text.
        n_windows: The number of windows in the segment.
        anchor: The minimizer hash.
        recurs: Whether the minimizer occurs again after the first window.
    """

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
) -> Iterator[Segments]:
    """Assign each ``window`` of the texts delimited by ``offsets`` to exactly one segment.

    A segment can contain duplicate windows only if its ``recurs`` flag is set.
    """
    n_grams = window - ngram_size + 1
    splits = np.sort(np.concatenate([offsets, offsets - window + 1]))
    for base in range(0, len(data) - window + 1, _CHUNK_SIZE):
        hashes = _gram_hashes(data[base : base + _CHUNK_SIZE + window - 1], ngram_size)
        minimizers = _sliding_reduce(hashes, 1, n_grams, np.minimum)
        count = len(minimizers)

        is_start = np.ones(count, bool)
        is_start[1:] = minimizers[1:] != minimizers[:-1]
        samples = minimizers[::_LONG_RUN_THRESHOLD]
        is_start[_LONG_RUN_THRESHOLD::_LONG_RUN_THRESHOLD] |= (
            samples[1:] == samples[:-1]
        )
        is_start[
            splits[slice(*np.searchsorted(splits, [base, base + count]))] - base
        ] = True

        run_starts = np.flatnonzero(is_start)
        recurs = np.logical_or.reduceat(
            ~is_start & (hashes[n_grams - 1 :] == minimizers), run_starts
        )
        text_idx = np.searchsorted(offsets, base + run_starts, "right") - 1
        in_bounds = base + run_starts + window <= offsets[text_idx + 1]
        start = base + run_starts - offsets[text_idx]
        n_windows = np.diff(run_starts, append=count)
        columns = (
            text_idx,
            start,
            n_windows,
            minimizers[run_starts].view(np.int64),
            recurs,
        )
        yield Segments(*(column[in_bounds] for column in columns))


def _gram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    width = min(ngram_size, 8)
    packed = np.ndarray(
        len(data) - width + 1, "<u8", data.tobytes() + bytes(8), strides=(1,)
    )
    return (
        _sliding_reduce(
            packed << np.uint64(64 - 8 * width), width, ngram_size, _combine_hashes
        )
        * _HASH_MULTIPLIER
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    return mixed


def _sliding_reduce(
    values: np.ndarray, span: int, target_span: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``span`` to ``target_span`` positions by doubling."""
    while span < target_span:
        step = min(span, target_span - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
