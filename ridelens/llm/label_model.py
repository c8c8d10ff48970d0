"""A generative label model for noisy, correlated labelling functions (LFs), fitted with few or no true labels.

Each LF either fires, voting for its fixed class, or abstains. Given the true class, an LF depends on at most
one other, so the dependencies form a tree (Chow and Liu, 1968). Correlated LFs end up adjacent in the tree, so
their agreement is not treated as independent evidence. Expectation-maximisation (EM) learns the tree and its
probabilities using only the row count of each vote pattern.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from ridelens.llm.training import sigmoid

MAX_ITERATIONS = 200
TOLERANCE = 1e-6
# Additive smoothing for every cell of the pairwise count tables, so no vote pattern has zero probability.
PSEUDOCOUNT = 0.05

# Maps a batch of vote patterns, given as `fired`, `rows` and `labels`, to a fixed-size vector of expected counts.
ExpectedCountsFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LabelModel:
    """A Chow-Liu tree that stores each LF's vote (0 or 1) and parent. The root is its own parent.

    `joint[class, lf, parent fired, lf fired]` is the joint probability of the class and the two LF states.
    """

    votes: np.ndarray
    parents: np.ndarray
    joint: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, fired: np.ndarray, rows: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit to vote patterns `fired[pattern, lf]`, each with a count in `rows` and a label of 0, 1 or NaN.

        Labelled rows get at least as much total weight as unlabelled rows, so they determine what the classes mean.
        """
        return cls.fit_in_parts(votes, lambda counts_fn: counts_fn(fired, rows, labels))

    @classmethod
    def fit_in_parts(
        cls, votes: np.ndarray, aggregate: Callable[[ExpectedCountsFn], np.ndarray]
    ) -> "LabelModel":
        """Fit to partitioned patterns. On each iteration, `aggregate` sums the expected counts over all partitions."""
        pair_probs = _pairwise_joint_probabilities(
            aggregate(partial(_expected_counts, partial(_initial_estimate, votes))),
            len(votes),
        )
        for _ in range(MAX_ITERATIONS):
            model = cls._likeliest(votes, pair_probs)
            prev_probs = pair_probs
            pair_probs = _pairwise_joint_probabilities(
                aggregate(partial(_expected_counts, model.posterior)), len(votes)
            )
            if np.abs(pair_probs - prev_probs).max() <= TOLERANCE:
                break
        return model

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each vote pattern."""
        lf_indices = np.arange(len(self.votes))
        fired = fired.astype(np.intp)
        conditional_probs = self.joint / self.joint.sum(axis=3, keepdims=True)
        # The root has no parent, so its factor includes the class prior instead.
        conditional_probs[:, 0] = self.joint[:, 0].sum(axis=1, keepdims=True)
        log_prob_neg, log_prob_pos = np.log(conditional_probs)[
            :, lf_indices, fired[:, self.parents], fired
        ].sum(axis=2)
        return sigmoid(log_prob_pos - log_prob_neg)

    def accuracies(self) -> np.ndarray:
        """Return the probability that each LF is correct when it fires."""
        fire_probs = self.joint[..., 1].sum(axis=2)
        return fire_probs[self.votes, np.arange(len(self.votes))] / fire_probs.sum(
            axis=0
        )

    def correlations(self) -> np.ndarray:
        """Return each LF's within-class correlation with its parent."""
        class_priors = self.joint.sum(axis=(2, 3))
        parent_probs = self.joint[:, :, 1].sum(axis=2)
        child_probs = self.joint[..., 1].sum(axis=2)
        variances = [
            (probs * (1 - probs / class_priors)).sum(axis=0)
            for probs in (parent_probs, child_probs)
        ]
        return (self.joint[..., 1, 1] - parent_probs * child_probs / class_priors).sum(
            axis=0
        ) / np.sqrt(variances[0] * variances[1])

    @classmethod
    def _likeliest(cls, votes: np.ndarray, pair_probs: np.ndarray) -> "LabelModel":
        """Build the maximum-likelihood tree from the output of `_pairwise_joint_probabilities`."""
        independent_probs = (
            pair_probs.sum(3, keepdims=True)
            * pair_probs.sum(4, keepdims=True)
            / pair_probs.sum((3, 4), keepdims=True)
        )
        parents = _maximum_spanning_tree(
            (pair_probs * np.log(pair_probs / independent_probs)).sum(axis=(0, 3, 4))
        )
        return cls(votes, parents, pair_probs[:, parents, np.arange(len(votes))])


def _initial_estimate(votes: np.ndarray, fired: np.ndarray) -> np.ndarray:
    """Estimate the probability of class 1 by comparing the fractions of positive and negative LFs that fired."""
    neg_rate, pos_rate = (
        fired[:, votes == label].sum(axis=1) / max((votes == label).sum(), 1)
        for label in (0, 1)
    )
    return pos_rate / (pos_rate + neg_rate + 1e-3)


def _expected_counts(
    posterior_fn: Callable, fired: np.ndarray, rows: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the expected row counts per class and state of each LF pair, for labelled and then unlabelled rows."""
    is_labelled = ~np.isnan(labels)
    posteriors = np.where(is_labelled, labels, posterior_fn(fired))
    states = (
        np.stack([~fired, fired], axis=2)
        .reshape(len(fired), 2 * fired.shape[1])
        .astype(float)
    )
    weights = (
        rows * mask * class_probs
        for mask in (is_labelled, ~is_labelled)
        for class_probs in (1 - posteriors, posteriors)
    )
    return np.ravel([(states.T * weight) @ states for weight in weights])


def _pairwise_joint_probabilities(counts: np.ndarray, num_lfs: int) -> np.ndarray:
    """Normalise expected counts to joint probabilities, indexed by `[class, lf i, lf j, i fired, j fired]`."""
    labelled, unlabelled = counts.reshape(2, 2, num_lfs, 2, num_lfs, 2).transpose(
        0, 1, 2, 4, 3, 5
    )
    pair_counts = (
        labelled * max(1, unlabelled.sum() / max(labelled.sum(), 1))
        + unlabelled
        + PSEUDOCOUNT
    )
    return pair_counts / pair_counts.sum(axis=(0, 3, 4), keepdims=True)


def _maximum_spanning_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(mutual_info), np.intp)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        frontier_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, node = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        parents[node], in_tree[node] = parent, True
    return parents
