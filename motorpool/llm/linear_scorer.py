"""Logistic regression on hashed features of the full text."""

from __future__ import annotations

import string
from dataclasses import dataclass
from zlib import crc32

import numpy as np

_FEATURE_BITS = 11
N_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Shape features preserve whitespace and punctuation, but reduce each letter to its case.
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)

_REG_PARAM = 1e-4
_ITERATIONS = 150


def features(text: bytes) -> np.ndarray:
    """Hash words, shape trigrams, word and bigram repeat distances, and length into a vector.

    Each feature group is L2-normalised, so long and short texts are on the same scale.
    """
    words = np.fromiter(map(crc32, text.lower().split()), np.uint32)
    shape = text.translate(_CHAR_CLASS_TABLE)
    trigrams = np.ndarray(len(shape), "<u4", shape + b"   ", strides=(1,)) << np.uint32(
        8
    )
    bigrams = words[:-1] * _HASH_MULTIPLIER + words[1:]
    length_bin = len(words).bit_length() // 2
    feature_groups = (
        words,
        trigrams,
        _log_repeat_distances(words),
        _log_repeat_distances(bigrams),
        np.array([length_bin], np.uint32),
    )
    vector = np.zeros(N_FEATURES, np.float32)
    for group, keys in enumerate(feature_groups):
        buckets = (keys + np.uint32(64 * group)) * _HASH_MULTIPLIER >> np.uint32(
            32 - _FEATURE_BITS
        )
        vector += np.sqrt(
            np.bincount(buckets, minlength=N_FEATURES) / max(len(keys), 1)
        )
    return vector


def _log_repeat_distances(keys: np.ndarray) -> np.ndarray:
    """Return the bit length of each key's distance to its previous occurrence, or 0 if none.

    Results are in sorted key order and omit the first key.
    """
    positions = np.arange(len(keys), dtype=np.uint64)
    sorted_keys = np.sort(keys.astype(np.uint64) << np.uint64(32) | positions)
    gaps = sorted_keys[1:] - sorted_keys[:-1]
    return np.frexp(np.where(gaps < len(keys), gaps, 0))[1].astype(np.uint32)


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


@dataclass(frozen=True)
class LinearScorer:
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, examples: np.ndarray, labels: np.ndarray) -> LinearScorer:
        """Minimise cross-entropy on soft ``labels`` using Nesterov accelerated gradient descent."""
        bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        if not len(labels):
            return cls(np.zeros(N_FEATURES, np.float32), bias)
        # Centre the features implicitly to avoid copying the examples.
        mean = examples.mean(axis=0)
        variance = float(np.vdot(examples, examples) / len(labels) - mean @ mean)
        step_size = 4 / max(1, variance)  # The reciprocal of a bound on the curvature.
        params = lookahead = np.append(np.zeros(N_FEATURES), bias).astype(np.float32)
        for step in range(_ITERATIONS):
            log_odds = examples @ lookahead[:-1] + (
                lookahead[-1] - mean @ lookahead[:-1]
            )
            errors = ((_sigmoid(log_odds) - labels) / len(labels)).astype(np.float32)
            gradient = np.append(errors @ examples - errors.sum() * mean, errors.sum())
            previous = params
            params = lookahead - step_size * (gradient + _REG_PARAM * lookahead)
            lookahead = params + step / (step + 3) * (params - previous)
        return cls(params[:-1], float(params[-1] - params[:-1] @ mean))

    def probability(self, text: bytes) -> float:
        return float(_sigmoid(float(features(text) @ self.weights) + self.bias))
