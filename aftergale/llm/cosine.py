"""Exact top-k cosine similarity search over blocks of vectors within a task."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from aftergale.llm import arrays

MATCH_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Matrix product rounding varies by position, so those scores only prefilter, with this tolerance.
_ROUNDING_TOLERANCE = 1e-9
_SCORES_PER_PASS = 1 << 16


class Vectors(NamedTuple):
    """Ids and their L2-normalised float64 vectors."""

    ids: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "Vectors":
        """Build from one or more rows of ``id`` and ``vector`` (finite, nonzero, equal length)."""
        table = pa.table(rows)
        values = table["vector"].combine_chunks().flatten().to_numpy()
        matrix = values.astype(np.float64).reshape(len(table), -1)
        # Rescale first so that squaring extreme components does not overflow or underflow.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        return cls(
            table["id"].to_numpy(),
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True),
        )


def top_k_matches(
    queries: Vectors,
    vectors: Vectors,
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours within its blocks, excluding its own id.

    A block is a pair of query indices and vector indices. Ties are broken by the smaller id.
    """
    thresholds = np.full(len(queries.ids), -2.0)
    pairs = [np.zeros((2, 0), dtype=np.int64)]
    n_unranked = 0
    for query_idx, vector_idx in blocks:
        candidates = vectors.units[vector_idx].T
        batch_size = max(1, _SCORES_PER_PASS // len(vector_idx))
        for batch in np.split(query_idx, range(batch_size, len(query_idx), batch_size)):
            scores = queries.units[batch] @ candidates
            scores[queries.ids[batch, None] == vectors.ids[vector_idx]] = -np.inf
            if len(vector_idx) >= k:
                thresholds[batch] = np.maximum(
                    thresholds[batch], np.partition(scores, -k, axis=1)[:, -k]
                )
            rows, columns = np.nonzero(
                scores >= thresholds[batch, None] - _ROUNDING_TOLERANCE
            )
            pairs.append(np.stack([batch[rows], vector_idx[columns]]))
            n_unranked += len(rows)
            if n_unranked > _SCORES_PER_PASS:
                pairs = [_rank_pairs(queries, vectors, np.hstack(pairs), k)[0]]
                n_unranked = 0
    (query_idx, vector_idx), scores = _rank_pairs(queries, vectors, np.hstack(pairs), k)
    return pa.table(
        [queries.ids[query_idx], vectors.ids[vector_idx], scores],
        schema=MATCH_ARROW_SCHEMA,
    )


def _rank_pairs(
    queries: Vectors, vectors: Vectors, pairs: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct pairs per query and their scores."""
    scores = np.empty(pairs.shape[1])
    for batch in arrays.slice_by_size(
        np.full(len(scores), vectors.units.shape[1]), _SCORES_PER_PASS
    ):
        scores[batch] = (
            queries.units[pairs[0, batch]] * vectors.units[pairs[1, batch]]
        ).sum(axis=1)
    ids = vectors.ids[pairs[1]]
    order = np.lexsort((ids, -scores, pairs[0]))
    order = order[arrays.run_offsets(pairs[0, order], ids[order])[:-1]]
    offsets = arrays.run_offsets(pairs[0, order])
    top_k_idx = order[
        arrays.concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))
    ]
    return pairs[:, top_k_idx], scores[top_k_idx]
