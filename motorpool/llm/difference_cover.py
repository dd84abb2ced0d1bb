"""Difference covers for sparse, periodic sampling of text positions.

Any two positions can be shifted by the same small offset so that both are sampled.
"""

from __future__ import annotations

import numpy as np

# Perfect difference sets keyed by period: each nonzero difference occurs exactly once.
_PERFECT_DIFFERENCE_SETS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}


class DifferenceCover:
    """A set of residues whose pairwise differences cover every value modulo ``period``.

    Uses the sparsest known cover whose period is at most ``max_period``.
    """

    def __init__(self, max_period: int = max(_PERFECT_DIFFERENCE_SETS)) -> None:
        self.period = max(
            period
            for period in _PERFECT_DIFFERENCE_SETS
            if period <= max(max_period, 1)
        )
        self.residues = np.array(_PERFECT_DIFFERENCE_SETS[self.period])
        self._lower_of_difference = np.zeros(self.period, np.int64)
        for residue in self.residues:
            self._lower_of_difference[(self.residues - residue) % self.period] = residue

    def positions(self, stop: int) -> np.ndarray:
        """Return the covered positions below ``stop`` in ascending order."""
        positions = np.add.outer(np.arange(0, stop, self.period), self.residues).ravel()
        return positions[positions < stop]

    def shift(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return an offset below ``period`` that moves both ``a`` and ``b`` to covered positions."""
        return (self._lower_of_difference[(b - a) % self.period] - a) % self.period
