"""LSH index parameter tuning to minimise the cost of finding the vectors within a radius.

The projections of two unit vectors are jointly normal, with correlation equal to their cosine
similarity. The probability that a query's probes hit a vector therefore depends only on their
distance. The data only determine the distribution of distances, and hence the cost of the probes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from aftergale.llm.stable_hashing import StableHashes, select_best_perturbations

# Maximum Euclidean distance between unit vectors.
MAX_DISTANCE = 2.0
# Assumed cost of one probe, relative to scoring one candidate.
PROBE_COST = 0.125

# Candidate bucket widths, as multiples of the radius.
_BUCKET_WIDTHS = np.geomspace(1, 8, 10)
_MAX_PROJECTIONS = 24
_SIMULATED_QUERIES = 48
# Quantile boundaries that split the vectors into layers by distance from a query.
_LAYERS = np.array([0, 0.001, 0.01, 0.1, 1])

_erf = np.vectorize(math.erf)


@dataclass(frozen=True)
class IndexSettings:
    """Constraints for tuning an LSH index."""

    # Number of hash tables. Each table stores a copy of every vector.
    tables: int = 8
    # Maximum number of buckets a query probes per table.
    probes: int = 256
    # Probability of finding a query's farthest true neighbour. Recall is higher for nearer ones.
    target_recall: float = 0.92
    # Number of vectors sampled to estimate distances, using their exact neighbours in the full data.
    tuning_sample: int = 256
    # Approximate number of indexed vectors per task, and likewise of queries.
    cell_rows: int = 8192
    seed: int = 0


@dataclass(frozen=True)
class IndexShape:
    """LSH parameters: table count, projections per table, bucket width and probes per table."""

    tables: int
    projections: int
    width: float
    probes: int

    def hashes(self, dimensions: int, seed: int) -> StableHashes:
        """Generate hash functions with these parameters for vectors of the given dimension."""
        return StableHashes.draw(
            dimensions, self.tables, self.projections, seed, self.width
        )


def tune_index_shape(
    radius: float, distances: np.ndarray, size: int, settings: IndexSettings
) -> IndexShape:
    """Return the cheapest shape that meets the target recall at ``radius``.

    Cost is measured in probes and candidates. ``distances`` is a sample of the pairwise distances
    between the ``size`` vectors. At the maximum radius, all vectors share one bucket.
    """
    if radius >= MAX_DISTANCE:
        return IndexShape(tables=1, projections=0, width=radius, probes=1)
    per_table_recall = 1 - (1 - settings.target_recall) ** (1 / settings.tables)
    layer_distances = np.quantile(
        np.append(distances, MAX_DISTANCE), (_LAYERS[:-1] + _LAYERS[1:]) / 2
    )
    costs = {}
    for width in radius * _BUCKET_WIDTHS:
        collision_probs = _collision_probabilities(
            np.append(radius, layer_distances), width, settings.probes
        )
        for projections, (neighbour_probs, *layer_probs) in enumerate(
            collision_probs, start=1
        ):
            last_probe = int(np.searchsorted(neighbour_probs, per_table_recall))
            if last_probe == len(neighbour_probs):
                break
            expected_candidates = (
                size * np.diff(_LAYERS) @ np.array(layer_probs)[:, last_probe]
            )
            shape = IndexShape(settings.tables, projections, width, last_probe + 1)
            costs[shape] = expected_candidates + PROBE_COST * shape.probes
    return min(
        costs,
        key=costs.get,
        default=tune_index_shape(MAX_DISTANCE, distances, size, settings),
    )


def _collision_probabilities(
    distances: np.ndarray, width: float, probes: int
) -> Iterator[np.ndarray]:
    """Yield collision probabilities by distance and probe count, for each projection count."""
    queries = (
        np.random.default_rng(0).normal(size=(_SIMULATED_QUERIES, _MAX_PROJECTIONS))
        / width
    )
    cosines = (1 - distances**2 / 2)[:, None, None]
    scales = np.sqrt(2 * (1 - cosines**2)) / width + np.finfo(float).eps
    probs = np.ones((len(distances), len(queries), 1))
    for selected, position in zip(
        select_best_perturbations(queries, probes), queries.T[..., None]
    ):
        edges = np.floor(position) + np.arange(-1, 3)
        lower, same, upper = np.dsplit(
            np.diff(_erf((edges - cosines * position) / scales)) / 2, 3
        )
        candidate_probs = np.dstack([probs * same, probs * lower, probs * upper])
        probs = np.take_along_axis(candidate_probs, selected[None], axis=2)
        yield probs.mean(axis=1).cumsum(axis=1)
