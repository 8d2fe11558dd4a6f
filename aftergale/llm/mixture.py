"""Model the words of each document as a sparse mixture of languages.

Each word is assumed to come from one language, sampled from per-document proportions, as in Lui,
Lau and Baldwin, "Automatic detection and language identification of multilingual documents" (2014).
"""

import numpy as np

from aftergale.llm import arrays

# Expectation-maximisation has converged for a document once no proportion changes by more than this.
TOLERANCE = 1e-3


def infer_proportions(
    likelihoods: np.ndarray, counts: np.ndarray, sizes: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's language proportions and its monolingual log-likelihoods.

    ``likelihoods`` has a row per language and a column per distinct word of each document, with
    word frequencies in ``counts``. ``sizes`` holds each document's column count, at least one.

    Forward selection starts from the best single language. It adds the best remaining candidate
    and refits the proportions for as long as that raises the log-likelihood by more than
    ``penalty`` plus half the logarithm of the word count (the Bayesian information criterion).
    """
    starts = arrays.lengths_to_offsets(sizes)[:-1]
    monolingual_loglik = _segment_sums(np.log(likelihoods) * counts, sizes)
    min_gain = penalty + 0.5 * np.log(_segment_sums(counts, sizes))
    proportions = np.zeros_like(monolingual_loglik)
    active_docs = np.arange(len(sizes))
    selected = monolingual_loglik.argmax(axis=0, keepdims=True)
    loglik = monolingual_loglik.max(axis=0)
    proportions[selected, active_docs] = 1

    while len(active_docs) and len(selected) < len(likelihoods):
        active_sizes = sizes[active_docs]
        word_indices = arrays.concat_ranges(starts[active_docs], active_sizes)
        active_likelihoods = likelihoods.take(word_indices, axis=1)
        active_counts = counts[word_indices]
        mixture = (
            active_likelihoods
            * np.repeat(proportions[:, active_docs], active_sizes, axis=1)
        ).sum(axis=0)
        candidate_scores = _segment_sums(
            np.log1p(active_likelihoods / mixture) * active_counts, active_sizes
        )
        np.put_along_axis(candidate_scores, selected, -np.inf, axis=0)
        selected = np.vstack([selected, candidate_scores.argmax(axis=0)])

        selected_likelihoods = np.take_along_axis(
            active_likelihoods, np.repeat(selected, active_sizes, axis=1), axis=0
        )
        weights = _expectation_maximisation(
            selected_likelihoods, active_counts, active_sizes
        )
        mixture = (selected_likelihoods * np.repeat(weights, active_sizes, axis=1)).sum(
            axis=0
        )
        new_loglik = _segment_sums(np.log(mixture) * active_counts, active_sizes)
        improved = new_loglik - loglik > min_gain[active_docs]
        active_docs = active_docs[improved]
        selected = selected[:, improved]
        loglik = new_loglik[improved]
        proportions[selected, active_docs] = weights[:, improved]
    return proportions.T, monolingual_loglik.T


def _expectation_maximisation(
    likelihoods: np.ndarray, counts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    weights = np.full((len(likelihoods), len(sizes)), 1 / len(likelihoods))
    active_docs = np.arange(len(sizes))
    while len(active_docs):
        joint = likelihoods * np.repeat(weights[:, active_docs], sizes, axis=1)
        expected_counts = _segment_sums(joint * (counts / joint.sum(axis=0)), sizes)
        new_weights = expected_counts / expected_counts.sum(axis=0)
        unconverged = (
            np.abs(new_weights - weights[:, active_docs]).max(axis=0) > TOLERANCE
        )
        weights[:, active_docs] = new_weights
        word_mask = np.repeat(unconverged, sizes)
        likelihoods = likelihoods.compress(word_mask, axis=1)
        counts = counts[word_mask]
        active_docs = active_docs[unconverged]
        sizes = sizes[unconverged]
    return weights


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, arrays.lengths_to_offsets(sizes)[:-1], axis=-1)
