"""Blockwise suffix sorting with a difference cover (Kärkkäinen 2007, "Fast BWT in small space").

Suffixes at covered positions are ranked first. The rest are then sorted one bucket at a time by a
prefix one period long. Ties are broken with a single comparison of sample ranks, regardless of the
common prefix length. Memory therefore holds the text, the ranks and the sort keys of one bucket.
"""

from __future__ import annotations

import numpy as np

from motorpool.llm.difference_cover import DifferenceCover

_SAMPLES_PER_BUCKET = 256


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    cover: DifferenceCover,
    bucket_size: int = 1 << 16,
) -> np.ndarray:
    """Sort the offsets in ``starts`` lexicographically by their suffixes of byte array ``text``."""
    prefixes = _sliding_values(text, f"S{cover.period}")
    ranks = _rank_sample(prefixes, cover)

    bucket_keys = _sliding_values(text, ">u8")[starts].astype(np.uint64)
    stride = max(1, bucket_size // _SAMPLES_PER_BUCKET)
    splitters = np.unique(np.sort(bucket_keys[::stride])[:: bucket_size // stride])
    bucket_ids = np.searchsorted(splitters, bucket_keys, "right")

    buckets = []
    for bucket_id in range(len(splitters) + 1):
        suffixes = starts[bucket_ids == bucket_id]
        buckets.append(
            _break_ties(*_sort_by(suffixes, prefixes[suffixes]), ranks, cover)
        )
    return np.concatenate(buckets)


def find_adjacent_prefix_matches(
    text: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices of ``suffixes`` that share their first ``length`` bytes with the next."""
    step = min(8, 1 << (length.bit_length() - 1))
    chunks = _sliding_values(text, f"u{step}")
    indices = np.arange(len(suffixes) - 1)
    for offset in (length - step, *range(0, length - step, step)):
        indices = indices[
            chunks[suffixes[indices] + offset] == chunks[suffixes[indices + 1] + offset]
        ]
    return indices


def _sliding_values(text: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte offset, zero-padded past the end."""
    padded = np.pad(text, (0, np.dtype(dtype).itemsize))
    return np.ndarray(len(text), dtype, padded, strides=(1,))


def _sort_by(suffixes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by key, and a mask of where each group of equal keys starts."""
    order = np.argsort(keys)
    keys = keys[order]
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = keys[1:] != keys[:-1]
    return suffixes[order], is_group_start


def _tie_mask(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.roll(is_group_start, -1))


def _rank_sample(prefixes: np.ndarray, cover: DifferenceCover) -> np.ndarray:
    """Rank the suffix at each covered position using prefix doubling.

    Positions past the end get negative ranks that decrease with distance from the end.
    """
    end = len(prefixes)
    ranks = np.concatenate(
        [np.zeros(end, np.int32), -1 - np.arange(cover.period, dtype=np.int32)]
    )
    sample = cover.positions(end)
    indices = np.arange(len(sample))
    keys = prefixes[sample]
    prefix_len = cover.period
    while len(sample):
        sample, is_group_start = _sort_by(sample, keys)
        ranks[sample] = np.maximum.accumulate(indices * is_group_start)
        tied = _tie_mask(is_group_start)
        sample, indices = sample[tied], indices[tied]
        next_pos = sample + prefix_len
        next_rank = np.where(
            next_pos < end, ranks[np.minimum(next_pos, end)], end - 1 - next_pos
        )
        keys = (ranks[sample].astype(np.int64) << 32) + next_rank
        prefix_len *= 2
    return ranks


def _break_ties(
    suffixes: np.ndarray,
    is_group_start: np.ndarray,
    ranks: np.ndarray,
    cover: DifferenceCover,
) -> np.ndarray:
    """Order all groups tied on their first period with a vectorized quicksort on sample ranks."""
    indices = np.arange(len(suffixes))
    while (tied := _tie_mask(is_group_start)).any():
        indices = indices[tied]
        is_group_start = is_group_start[tied]
        members = suffixes[indices]
        group_ids = np.cumsum(is_group_start) - 1
        offsets = np.append(np.flatnonzero(is_group_start), len(is_group_start))
        pivots = members[(offsets[:-1] + offsets[1:]) // 2][group_ids]
        shift = cover.shift(members, pivots)
        side = np.sign(ranks[members + shift] - ranks[pivots + shift])
        suffixes[indices], is_group_start = _sort_by(members, 3 * group_ids + side)
    return suffixes
