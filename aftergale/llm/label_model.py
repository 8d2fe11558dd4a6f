"""A generative label model that combines noisy votes into probabilistic labels.

As in data programming (Ratner et al., 2016), the true class is a latent variable that generates the
votes of the labelling functions (LFs). Given the class, the votes form a dependency tree in which
each LF has one parent (Chow and Liu, 1968), so LFs with correlated errors are not double-counted.
Expectation-maximisation (EM) learns the class balance, the tree and each LF's firing rates from all
rows. The few rows with a known class keep that label.
"""

from dataclasses import dataclass

import numpy as np

# EM converges when the mean absolute change in the posteriors is at most this.
TOLERANCE = 1e-7
# Number of iterations that relearn the tree. Once it is fixed, the fit improves monotonically.
STRUCTURE_STEPS = 20
# LFs with a correlation above this threshold share one vote during initialisation.
CLIQUE_CORRELATION = 0.8
# Strength of the prior that smooths each rate, as a pseudo-count of rows.
PRIOR_ROWS = 2.0
# Prior probability that an LF fires on the class it votes for, and on the other class.
PRIOR_HIT_RATE, PRIOR_FALSE_RATE = 0.2, 0.002


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured model of labelling function votes.

    ``rates[y, j, v]`` is the probability that LF j fires given class y and parent vote v. The root
    is its own parent and has the same rate for either vote.
    """

    positive_share: float
    parents: np.ndarray
    rates: np.ndarray
    # Accuracy of each LF on the rows where it fires.
    accuracies: np.ndarray
    # Pairwise LF correlations after controlling for the class.
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        known: np.ndarray,
        stances: np.ndarray,
    ) -> "LabelModel":
        """Fit to distinct rows of 0/1 ``votes``, each seen ``counts`` times.

        ``known`` is a row's class or NaN, and ``stances`` the class that each voter votes for.
        """
        posteriors = np.where(
            np.isnan(known), _initial_posteriors(votes, counts, stances), known
        )
        model, step = None, 0
        while True:
            parents = model.parents if step >= STRUCTURE_STEPS else None
            weights = np.stack([1 - posteriors, posteriors]) * counts
            model = cls._maximise(votes, weights, stances, parents)
            previous = posteriors
            posteriors = np.where(np.isnan(known), model.posterior(votes), known)
            if counts @ np.abs(posteriors - previous) <= TOLERANCE * counts.sum():
                return model
            step += 1

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        fire_probs = self.rates[:, np.arange(len(self.parents)), votes[:, self.parents]]
        loglik_negative, loglik_positive = np.log(
            np.where(votes, fire_probs, 1 - fire_probs)
        ).sum(axis=2)
        log_odds = (
            loglik_positive
            - loglik_negative
            + np.log(self.positive_share / (1 - self.positive_share))
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    @classmethod
    def _maximise(
        cls,
        votes: np.ndarray,
        weights: np.ndarray,
        stances: np.ndarray,
        parents: np.ndarray | None,
    ) -> "LabelModel":
        lf_ids = np.arange(len(stances))
        prior_rates = np.where(
            np.arange(2)[:, None] == stances, PRIOR_HIT_RATE, PRIOR_FALSE_RATE
        )
        one_hot = np.stack([1 - votes, votes], axis=2).reshape(
            len(votes), 2 * len(lf_ids)
        )
        # joint[y, j, a, k, b]: weighted count of class y rows where LF j votes a and LF k votes b.
        joint = np.stack(
            [one_hot.T @ (one_hot * weight[:, None]) for weight in weights]
        )
        joint = joint.reshape(2, len(lf_ids), 2, len(lf_ids), 2)
        class_counts = weights.sum(axis=1)
        fire_counts = weights @ votes + PRIOR_ROWS * prior_rates
        marginal_rates = fire_counts / (class_counts[:, None] + PRIOR_ROWS)

        if parents is None:
            parents = _maximum_spanning_tree(_pairwise_mutual_information(joint))
        parent_joint = joint[:, lf_ids, :, parents, :].transpose(1, 0, 2, 3)
        rates = (parent_joint[:, :, 1] + PRIOR_ROWS * marginal_rates[:, :, None]) / (
            parent_joint.sum(axis=2) + PRIOR_ROWS
        )
        rates[:, parents == lf_ids] = marginal_rates[:, parents == lf_ids, None]
        return cls(
            positive_share=(class_counts[1] + 1) / (class_counts.sum() + 2),
            parents=parents,
            rates=rates,
            accuracies=fire_counts[stances, lf_ids] / fire_counts.sum(axis=0),
            correlations=_correlation_matrix(joint[:, :, 1, :, 1], class_counts),
        )


def _initial_posteriors(
    votes: np.ndarray, counts: np.ndarray, stances: np.ndarray
) -> np.ndarray:
    """Return a soft majority vote. Highly correlated LFs share one vote so they cannot dominate."""
    cooccurrences = votes.T @ (votes * counts[:, None])
    correlations = _correlation_matrix(cooccurrences[None], counts.sum(keepdims=True))
    clique_sizes = (correlations > CLIQUE_CORRELATION).sum(axis=0)
    scores = votes @ (np.where(stances, 1, -0.5) / np.maximum(clique_sizes, 1))
    return (scores / 2).clip(0, 1)


def _pairwise_mutual_information(joint: np.ndarray) -> np.ndarray:
    """Return each LF pair's mutual information given the class, scaled by the row count."""
    eps = np.finfo(float).eps
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=2, keepdims=True
    )
    scaled_joint = joint * joint.sum(axis=(2, 4), keepdims=True)
    return (joint * np.log((scaled_joint + eps) / (marginal_product + eps))).sum(
        axis=(0, 2, 4)
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in a maximum spanning tree rooted at LF 0 (Prim's algorithm)."""
    parents = np.zeros(len(edge_weights), dtype=int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _correlation_matrix(
    cooccurrences: np.ndarray, row_counts: np.ndarray
) -> np.ndarray:
    fire_counts = np.diagonal(cooccurrences, axis1=1, axis2=2)
    expected = (
        fire_counts[:, :, None]
        * fire_counts[:, None, :]
        / np.maximum(row_counts, 1e-9)[:, None, None]
    )
    covariance = (cooccurrences - expected).sum(axis=0)
    std = np.sqrt(np.maximum(np.diagonal(covariance), 1e-9))
    return covariance / np.outer(std, std)
