"""Estimate labeller reliability from agreement between labellers alone (Dawid and Skene 1979).

Each labeller has a confusion matrix: its probabilities of voting bad, abstaining and voting good,
given the document's class. A single accuracy is not enough, since most rules only vote one way.

The prior assumes that bad documents receive bad votes. This prevents a corpus with no bad votes
from being split into two classes on irrelevant differences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Smoothing pseudocounts. Rows are classes (bad, good) and columns are votes (bad, abstain, good).
_PRIOR_VOTES = np.array([[1.0, 1.0, 0.1], [0.1, 1.0, 1.0]])
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene model with classes 0 (bad) and 1 (good), and votes of -1, 0 or 1.

    Any other vote means the labeller was not evaluated, and is excluded from the likelihood.

    Attributes:
        shares: The prior probability of each class.
        rates: Conditional vote probabilities, indexed by labeller, class and vote + 1.
    """

    shares: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Run expectation-maximisation on distinct vote patterns, initialised by majority vote.

        Patterns in which every labeller abstains are uninformative and get zero weight.
        """
        encoded_votes = _one_hot(patterns)
        n_bad_votes, _, n_good_votes = encoded_votes.sum(axis=1).T
        counts = counts * (n_bad_votes + n_good_votes > 0)
        p_good = (1 + np.sign(n_good_votes - n_bad_votes)) / 2
        for _ in range(_MAX_ITERATIONS):
            class_counts = counts[:, None] * np.column_stack([1 - p_good, p_good])
            vote_counts = (
                np.einsum("pc,plv->lcv", class_counts, encoded_votes) + _PRIOR_VOTES
            )
            class_priors = (class_counts.sum(axis=0) + 1) / (counts.sum() + 2)
            model = cls(
                class_priors, vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
            prev_p_good = p_good
            p_good = model.posterior(patterns)
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-7):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good, for each row of votes."""
        likelihoods = np.exp(
            np.einsum("plv,lcv->pc", _one_hot(votes), np.log(self.rates))
        )
        joint_bad, joint_good = (self.shares * likelihoods).T
        return joint_good / (joint_bad + joint_good)

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint = self.rates * self.shares[:, None]
        return (joint[:, 0, 0] + joint[:, 1, 2]) / joint[:, :, [0, 2]].sum(axis=(1, 2))


def _one_hot(votes: np.ndarray) -> np.ndarray:
    return (votes[:, :, None] == [-1, 0, 1]).astype(float)
