"""A log-bilinear language model over token IDs, trained by noise-contrastive estimation (NCE).

The embeddings of the context tokens are multiplied by position-specific matrices and summed into a
predicted vector. A candidate's score is its dot product with that vector (Mnih and Teh, "A Fast and
Simple Algorithm for Training Neural Probabilistic Language Models", 2012). The output layer is a
class-factored softmax (Baltescu and Blunsom, "Pragmatic Neural Language Modelling in
Machine Translation", 2015), so exact normalisation takes only two short sums per token.

Scores are offsets to the unigram log-probabilities, which also define the noise distribution. An
untrained network is thus a unigram model, and the noise probabilities cancel out of the objective.
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import pairwise
from typing import Self

import numpy as np

from aftergale.llm import arrays

# Number of same-class tokens that share one set of noise samples.
GROUP_TOKENS = 32
# Chunk sizes in tokens, for sorting by class and for keeping class factors in the CPU cache.
SCORED_AT_ONCE = 1 << 18
NORMALISED_AT_ONCE = 1 << 10

_FLOAT_DTYPE = np.float32
_INIT_SCALE = 0.1
# AdaGrad's initial sum of squared gradients, which damps the first updates of a rare token.
_INITIAL_ACCUMULATOR = 0.1
# A sum of products below this value may have lost terms to underflow.
_EPSILON = 1e-30


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters."""

    context: int = 3
    dimensions: int = 16
    classes: int = 96
    noise_draws: int = 8
    batch_tokens: int = 2048
    learning_rate: float = 0.3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions % 2:
            raise ValueError(f"dimensions must be even, not {self.dimensions}")


@dataclass(frozen=True)
class Network:
    """A model stored as one weight matrix, with a per-row AdaGrad accumulator in ``squares``.

    The rows are, in order: token output embeddings, class output embeddings, token input
    embeddings, the start-of-text padding embedding, and the stacked position matrices.
    """

    architecture: NetworkSettings
    # Unigram probabilities by token ID. IDs are assigned in descending order of frequency.
    unigram: np.ndarray
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, architecture: NetworkSettings) -> Self:
        """Initialise a network with probabilities proportional to the positive ``frequencies``."""
        n_outputs = len(frequencies) + architecture.classes
        dim = architecture.dimensions
        inputs = np.random.default_rng(architecture.seed).normal(
            size=(len(frequencies) + 1, dim)
        )
        position_matrices = np.tile(np.eye(dim), (architecture.context, 1))
        weights = np.vstack(
            [np.zeros((n_outputs, dim)), inputs * _INIT_SCALE, position_matrices]
        )
        accumulators = np.full(len(weights), _INITIAL_ACCUMULATOR, _FLOAT_DTYPE)
        return cls(
            architecture,
            frequencies / frequencies.sum(),
            weights.astype(_FLOAT_DTYPE),
            accumulators,
        )

    def log_probabilities(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the normalised natural log-probability of each token in concatenated texts."""
        padded, positions = self._padded(tokens, lengths)
        log_probs = -self._class_normalisers(padded, positions)
        for start in range(0, len(tokens), SCORED_AT_ONCE):
            classes = self._class_of[tokens[start : start + SCORED_AT_ONCE]]
            order = np.argsort(classes, kind="stable")
            for first, end in pairwise(arrays.run_offsets(classes[order])):
                indices = start + order[first:end]
                log_probs[indices] += self._score_class(
                    padded, positions[indices], classes[order[first]]
                )
        return log_probs

    def trained(
        self, tokens: np.ndarray, lengths: np.ndarray, rng: np.random.Generator
    ) -> Self:
        """Return a copy of the network trained for one epoch on concatenated texts."""
        network = replace(
            self, weights=self.weights.copy(), squares=self.squares.copy()
        )
        padded, positions = self._padded(tokens, lengths)
        groups, classes = _group_by_class(positions, self._class_of[tokens], rng)
        shared_rows = self._class_and_noise(classes, rng)
        sizes = np.full(len(groups), GROUP_TOKENS)
        for batch in arrays.slice_by_size(sizes, self.architecture.batch_tokens):
            network._learn(padded, groups[batch], shared_rows[batch])
        return network

    @cached_property
    def _class_of(self) -> np.ndarray:
        """Class ID per token. Bins have equal sqrt-probability mass, so frequent ones are small."""
        sqrt_probs = np.sqrt(self.unigram)
        quantiles = (np.cumsum(sqrt_probs) - sqrt_probs) / sqrt_probs.sum()
        bins = (quantiles * self.architecture.classes).astype(np.int16)
        return np.unique(bins, return_inverse=True)[1].astype(np.int16)

    @cached_property
    def _class_bounds(self) -> np.ndarray:
        return arrays.run_offsets(self._class_of)

    @cached_property
    def _cumulative(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.unigram)])

    @cached_property
    def _class_unigram(self) -> np.ndarray:
        return np.add.reduceat(self.unigram, self._class_bounds[:-1])

    @property
    def _positions(self) -> slice:
        return slice(-self.architecture.context * self.architecture.dimensions, None)

    @property
    def _class_vectors(self) -> np.ndarray:
        return self.weights[len(self.unigram) :][: len(self._class_unigram)]

    @cached_property
    def _terms(self) -> np.ndarray:
        """Each token's contribution to the predicted vector, per context position."""
        inputs = self.weights[
            len(self.unigram) + self.architecture.classes : self._positions.start
        ]
        dim = self.architecture.dimensions
        terms = inputs @ self.weights[self._positions].reshape(-1, dim, dim)
        terms[0, :, -1] += _INIT_SCALE
        return terms

    @cached_property
    def _class_factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Each term's per-class factors, ``exp(score - max_score)``, and its maximum score."""
        scores = self._terms @ self._class_vectors.T
        scores[0] += np.log(self._class_unigram)
        max_scores = scores.max(axis=2)
        return np.exp(scores - max_scores[..., None]), max_scores

    def _padded(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts left-padded by the context size, and the original tokens' positions."""
        context_size = self.architecture.context
        offsets = arrays.lengths_to_offsets(lengths + context_size)
        positions = arrays.concat_ranges(offsets[:-1] + context_size, lengths)
        padded = np.full(
            offsets[-1], len(self.unigram), np.min_scalar_type(len(self.unigram))
        )
        padded[positions] = tokens
        return padded, positions

    def _predict(
        self, padded: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each position's context row indices, concatenated embeddings and predicted vector.

        A constant added to the last component lets that output embedding component act as a bias.
        """
        context = padded.take(
            positions - np.arange(1, self.architecture.context + 1)[:, None]
        )
        rows = context.T.astype(np.intp, order="C") + (
            len(self.unigram) + self.architecture.classes
        )
        inputs = _take_rows(self.weights, rows).reshape(len(positions), -1)
        predictions = inputs @ self.weights[self._positions]
        predictions[:, -1] += _INIT_SCALE
        return rows, inputs, predictions

    def _class_normalisers(
        self, padded: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute the log-sum-exp of the class logits at each position.

        Logits are additive over the context, so their exponentials are products of precomputed
        factors. Per-token exponentials are only needed where those products may have underflowed.
        """
        factors, max_scores = self._class_factors
        totals = np.empty(len(positions))
        ones = np.ones(factors.shape[2], _FLOAT_DTYPE)
        for start in range(0, len(positions), NORMALISED_AT_ONCE):
            chunk = slice(start, start + NORMALISED_AT_ONCE)
            totals[chunk] = (
                reduce(
                    operator.imul,
                    _lookup_context_entries(factors, padded, positions[chunk]),
                )
                @ ones
            )
        log_totals = np.log(totals.clip(_EPSILON)) + sum(
            _lookup_context_entries(max_scores, padded, positions)
        )
        underflow_mask = totals < _EPSILON
        predictions = sum(
            _lookup_context_entries(self._terms, padded, positions[underflow_mask])
        )
        logits = predictions @ self._class_vectors.T + np.log(self._class_unigram)
        log_totals[underflow_mask] = np.logaddexp.reduce(logits, axis=1)
        return log_totals

    def _score_class(
        self, padded: np.ndarray, positions: np.ndarray, class_id: int
    ) -> np.ndarray:
        """Return the class logit plus the within-class log-probability for tokens of one class."""
        predictions = reduce(
            operator.iadd, _lookup_context_entries(self._terms, padded, positions)
        )
        first, end = self._class_bounds[class_id : class_id + 2]
        softmax_args = (
            self.weights[first:end],
            self.unigram[first:end],
            padded[positions] - first,
        )
        logits = predictions @ self._class_vectors[class_id] + np.log(
            self._class_unigram[class_id]
        )
        return (
            logits + _log_softmax(predictions, *softmax_args)
            if end - first > 1
            else logits
        )

    def _learn(
        self, padded: np.ndarray, groups: np.ndarray, shared_rows: np.ndarray
    ) -> None:
        """Run one NCE step, contrasting targets with noise classes and same-class noise tokens."""
        rows, inputs, flat_predictions = self._predict(padded, groups.ravel())
        predictions = flat_predictions.reshape(*groups.shape, -1)
        mask = (groups > 0).astype(_FLOAT_DTYPE)
        log_noise_ratio = _FLOAT_DTYPE(np.log(self.architecture.noise_draws))

        targets = np.minimum(padded.take(groups), len(self.unigram) - 1).astype(np.intp)
        target_vectors = _take_rows(self.weights, targets)
        target_errors = (
            1
            - _sigmoid(
                np.einsum("gtd,gtd->gt", predictions, target_vectors) - log_noise_ratio
            )
        ) * mask

        shared_vectors = _take_rows(self.weights, shared_rows)
        shared_errors = -_sigmoid(shared_vectors @ predictions.mT - log_noise_ratio)
        shared_errors[:, 0] += 1
        shared_errors *= mask[:, None]

        prediction_grads = (
            shared_errors.mT @ shared_vectors
            + target_errors[..., None] * target_vectors
        ).reshape(flat_predictions.shape)
        self._step(rows, prediction_grads @ self.weights[self._positions].T)
        self._step(targets, target_errors[..., None] * predictions)
        self._step(shared_rows, shared_errors @ predictions)
        self._step(
            np.arange(len(self.weights))[self._positions], inputs.T @ prediction_grads
        )

    def _class_and_noise(
        self, classes: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return row indices for each group's class, noise classes and same-class noise tokens."""
        class_draws, token_draws = rng.random(
            (2, len(classes), self.architecture.noise_draws)
        )
        class_cdf = self._cumulative[self._class_bounds]
        noise_classes = np.searchsorted(class_cdf[1:-1], class_draws, "right")
        quantiles = (
            class_cdf[classes, None] + token_draws * self._class_unigram[classes, None]
        )
        noise_tokens = np.searchsorted(self._cumulative[1:-1], quantiles, "right")
        class_rows = np.column_stack([classes, noise_classes]) + len(self.unigram)
        return np.hstack([class_rows, noise_tokens])

    def _step(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Apply an AdaGrad ascent step to the given rows, which may contain duplicates."""
        dim = self.architecture.dimensions
        rows, gradients = rows.ravel(), gradients.reshape(-1, dim)
        np.add.at(self.squares, rows, np.einsum("rd,rd->r", gradients, gradients))
        gradients *= (
            self.architecture.learning_rate / np.sqrt(self.squares.take(rows))
        )[:, None]
        # Scatter-add dominates the runtime; a complex view updates two weights for the cost of one.
        weights, updates = (
            arr.view(np.complex64).ravel() for arr in (self.weights, gradients)
        )
        n_pairs = dim // 2
        np.add.at(
            weights, np.add.outer(rows * n_pairs, np.arange(n_pairs)).ravel(), updates
        )


def _take_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather rows, skipping bounds checks because the indices are known to be valid."""
    return table.take(indices, axis=0, mode="clip")


def _lookup_context_entries(
    tables: np.ndarray, padded: np.ndarray, positions: np.ndarray
) -> Iterator[np.ndarray]:
    """For each context offset, yield its table's entries for the tokens at that offset."""
    for offset, table in enumerate(tables, start=1):
        yield _take_rows(table, padded.take(positions - offset))


def _group_by_class(
    positions: np.ndarray, classes: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Randomly partition positions into fixed-size, single-class groups, padded with position 0.

    Each class is spread evenly across the output, so all batches have the same class distribution.
    """
    shuffled = rng.permutation(len(positions))
    by_class = shuffled[np.argsort(classes[shuffled], kind="stable")]
    class_sizes = np.bincount(classes)
    group_counts = -(-class_sizes // GROUP_TOKENS)
    groups = np.zeros((group_counts.sum(), GROUP_TOKENS), dtype=np.int64)
    slots = arrays.concat_ranges(
        arrays.lengths_to_offsets(group_counts)[:-1] * GROUP_TOKENS, class_sizes
    )
    groups.ravel()[slots] = positions[by_class]
    group_classes = arrays.parent_indices(group_counts)
    jittered_ranks = arrays.concat_ranges(
        np.zeros_like(group_counts), group_counts
    ) + rng.random(len(groups))
    order = np.argsort(jittered_ranks / group_counts[group_classes])
    return groups[order], group_classes[order]


def _log_softmax(
    predictions: np.ndarray,
    vectors: np.ndarray,
    priors: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return each target's log-probability under a prior-weighted softmax over ``vectors``."""
    scores = vectors @ predictions.T
    scores -= scores.max(axis=0)
    target_scores = scores[targets, np.arange(len(predictions))]
    return target_scores + np.log(
        priors[targets] / (priors.astype(_FLOAT_DTYPE) @ np.exp(scores, out=scores))
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
