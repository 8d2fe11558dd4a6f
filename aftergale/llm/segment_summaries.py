"""Bound the inner product of two vectors using per-segment means and standard deviations.

For a segment of w components, the inner product is w * (product of the means + covariance), and
the absolute covariance is at most the product of the standard deviations. Narrower segments give
tighter bounds at a higher cost, so pairs are filtered on wide segments first, then on narrow ones.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Below this fraction of remaining pairs, gathering them is faster than a dense matrix product.
SPARSE_FRACTION = 1 / 32

_SUMMARY_DTYPE = np.float32


def summarise_segments(vectors: np.ndarray, widths: Sequence[int]) -> np.ndarray:
    """Return each vector's segment means followed by its standard deviations, for each width.

    An incomplete last segment is zero-padded, which does not affect inner products.
    """
    stats = []
    for width in widths:
        padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % width)])
        segments = padded.reshape(len(vectors), padded.shape[1] // width, width)
        stats += [segments.mean(axis=2), segments.std(axis=2)]
    return np.hstack(stats).astype(_SUMMARY_DTYPE)


@dataclass(frozen=True)
class Level:
    """Segment summaries for one width, scaled so that their dot products give the bounds."""

    means: np.ndarray
    deviations: np.ndarray

    def __getitem__(self, rows: slice | np.ndarray) -> "Level":
        return Level(self.means[rows], self.deviations[rows])


def unpack_levels(
    summaries: np.ndarray, n_dims: int, widths: Sequence[int]
) -> Iterator[Level]:
    """Unpack ``summarise_segments`` output for vectors of size ``n_dims``, one level per width.

    Each vector gets an extra deviation term, proportional to its norm, to cover rounding error.
    """
    for width in widths:
        n_segments = -(-n_dims // width)
        scaled = summaries[:, : 2 * n_segments] * _SUMMARY_DTYPE(np.sqrt(width))
        tolerance = np.sqrt((n_segments + 8) * np.finfo(_SUMMARY_DTYPE).eps)
        slack = tolerance * np.linalg.norm(scaled, axis=1, keepdims=True)
        yield Level(scaled[:, :n_segments], np.hstack([scaled[:, n_segments:], slack]))
        summaries = summaries[:, 2 * n_segments :]


def find_candidate_pairs(
    left: Sequence[Level],
    right: Sequence[Level],
    eligible: np.ndarray,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``eligible`` pairs whose inner product may be in the left vector's score range."""
    min_scores, max_scores = min_scores.astype(_SUMMARY_DTYPE), max_scores.astype(
        _SUMMARY_DTYPE
    )

    def overlaps(
        centre: np.ndarray, radius: np.ndarray, rows: tuple | np.ndarray
    ) -> np.ndarray:
        return (centre + radius >= min_scores[rows]) & (
            centre - radius <= max_scores[rows]
        )

    levels = zip(left, right, strict=True)
    for lhs, rhs in levels:
        bounds = lhs.means @ rhs.means.T, lhs.deviations @ rhs.deviations.T
        eligible = eligible & overlaps(*bounds, np.s_[:, None])
        if np.count_nonzero(eligible) < SPARSE_FRACTION * eligible.size:
            break
    rows, columns = np.nonzero(eligible)
    for lhs, rhs in levels:
        lhs, rhs = lhs[rows], rhs[columns]
        bounds = np.vecdot(lhs.means, rhs.means), np.vecdot(
            lhs.deviations, rhs.deviations
        )
        is_candidate = overlaps(*bounds, rows)
        rows, columns = rows[is_candidate], columns[is_candidate]
    return rows, columns
