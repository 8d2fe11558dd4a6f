"""Multi-probe locality-sensitive hashing (LSH) for Euclidean distance.

A vector's bucket is the grid cell containing its Gaussian (2-stable) projections (Datar et al.,
2004). A neighbour outside this cell is most likely just across the nearest boundaries, so a query
also probes those cells (Lv et al., "Multi-probe LSH", 2007). The grid has no random offset: with a
boundary at the origin, every projection partitions unit vectors regardless of the bucket width.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class StableHashes:
    """A set of LSH tables. Each bucket key is a random linear combination of cell coordinates."""

    directions: np.ndarray
    coefficients: np.ndarray
    origins: np.ndarray

    @classmethod
    def draw(
        cls,
        dimensions: int,
        tables: int,
        projections: int,
        seed: int,
        width: float = 1.0,
    ) -> "StableHashes":
        """Generate random hash tables for the given vector ``dimensions`` and bucket ``width``."""
        rng = np.random.default_rng(seed)
        shape = (tables, projections)
        return cls(
            directions=rng.normal(size=(dimensions, *shape)) / width,
            coefficients=rng.integers(1 << 63, size=shape),
            origins=rng.integers(1 << 63, size=tables),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._keys(self._positions(vectors))

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the top ``n_probes`` keys per vector and table, ranked by neighbour likelihood."""
        positions = self._positions(vectors)
        keys = self._keys(positions)[..., None]
        for top_indices, step in zip(
            select_best_perturbations(positions, n_probes),
            self.coefficients.T[..., None],
        ):
            keys = np.take_along_axis(
                np.dstack([keys, keys - step, keys + step]), top_indices, axis=2
            )
        return keys

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        return np.tensordot(vectors, self.directions, axes=1)

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return self.origins + (
            np.floor(positions).astype(np.int64) * self.coefficients
        ).sum(axis=2)


def select_best_perturbations(
    positions: np.ndarray, n_probes: int
) -> Iterator[np.ndarray]:
    """For each coordinate, yield the indices of the top ``n_probes`` candidates, lowest cost first.

    Candidates are the previous selection with this coordinate unchanged, then decremented, then
    incremented. A perturbation costs the squared distance to the boundary it crosses, and the hit
    probability decays exponentially with total cost. Pruning is safe because leaving a coordinate
    unchanged costs nothing, so a pruned candidate can never re-enter the selection.
    """
    costs = np.zeros((*positions.shape[:-1], 1))
    for lower_dist in np.moveaxis(positions % 1, -1, 0)[..., None]:
        costs = np.concatenate(
            [costs, costs + lower_dist**2, costs + (1 - lower_dist) ** 2], axis=-1
        )
        top_indices = np.argsort(costs, axis=-1, kind="stable")[..., :n_probes]
        costs = np.take_along_axis(costs, top_indices, axis=-1)
        yield top_indices
