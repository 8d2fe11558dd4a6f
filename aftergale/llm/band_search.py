"""Top-k search within score bands, between a block of anchors and a block of candidate rows."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from aftergale.llm import arrays
from aftergale.llm.segment_summaries import Level, find_candidate_pairs

# Row batches start small and double in size, so the score floors are raised early.
FIRST_ROWS, MOST_ROWS = 64, 2048
ANCHORS_AT_ONCE = 512
# Batch size for exact scoring, in total vector components across pairs.
COMPONENTS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Block:
    """Integer vectors of equal dimension sorted by ascending ID, with label codes and summaries."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    levels: Sequence[Level]

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice) -> "Block":
        levels = [level[rows] for level in self.levels]
        return Block(self.ids[rows], self.labels[rows], self.vectors[rows], levels)


class Hits(NamedTuple):
    """Search results as parallel arrays of anchor ID, band index, matched row ID and score."""

    anchor_id: np.ndarray
    band: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def top_k_in_bands(
    anchors: Block,
    floors: np.ndarray,
    ceilings: np.ndarray,
    rows: Block,
    same_label: bool,
    k: int,
) -> Iterator[Hits]:
    """Yield the ``k`` highest-scoring rows per anchor and band, breaking ties by smallest ID.

    ``floors`` and ``ceilings`` are inclusive bounds with one row per anchor and one column per
    band. Candidates must share the anchor's label if ``same_label`` is true, and must have a
    different label otherwise. Self-matches are excluded.
    """
    for start in range(0, len(anchors), ANCHORS_AT_ONCE):
        batch = slice(start, start + ANCHORS_AT_ONCE)
        yield _search(
            anchors[batch], floors[batch].copy(), ceilings[batch], rows, same_label, k
        )


def _search(
    anchors: Block,
    floors: np.ndarray,
    ceilings: np.ndarray,
    rows: Block,
    same_label: bool,
    k: int,
) -> Hits:
    # Running top-k with one column per hit: flattened (anchor, band) index, row ID and score.
    top_k = np.empty((3, 0), dtype=np.int64)
    for batch in _iter_doubling_blocks(rows):
        is_active = floors <= ceilings
        min_floor = np.where(is_active, floors, np.inf).min(axis=1)
        max_ceiling = np.where(is_active, ceilings, -np.inf).max(axis=1)
        eligible = (anchors.labels[:, None] == batch.labels) == same_label
        anchor_idx, row_idx = find_candidate_pairs(
            anchors.levels, batch.levels, eligible, min_floor, max_ceiling
        )

        scores = exact_scores(anchors.vectors, anchor_idx, batch.vectors, row_idx)
        in_band = (floors[anchor_idx] <= scores[:, None]) & (
            scores[:, None] <= ceilings[anchor_idx]
        )
        pair, band = np.nonzero(
            in_band & (anchors.ids[anchor_idx] != batch.ids[row_idx])[:, None]
        )
        new_hits = (
            anchor_idx[pair] * floors.shape[1] + band,
            batch.ids[row_idx[pair]],
            scores[pair],
        )
        top_k, ranks = _select_top_k(np.hstack([top_k, new_hits]), k)
        # Later rows have larger IDs and lose ties, so they must exceed a full band's k-th score.
        full_bands, _, kth_scores = top_k[:, ranks == k - 1]
        floors.flat[full_bands] = kth_scores + 1
    anchor, band = np.divmod(top_k[0], floors.shape[1])
    return Hits(anchors.ids[anchor], band, *top_k[1:])


def exact_scores(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute exact inner products for the candidate pairs that remain after pruning."""
    scores = np.empty(len(rows), dtype=np.int64)
    for batch in arrays.slice_by_size(
        np.full(len(rows), left.shape[1]), COMPONENTS_AT_ONCE
    ):
        scores[batch] = np.vecdot(left[rows[batch]], right[columns[batch]])
    return scores


def _iter_doubling_blocks(rows: Block) -> Iterator[Block]:
    start = 0
    while start < len(rows):
        stop = start + min(max(start, FIRST_ROWS), MOST_ROWS)
        yield rows[start:stop]
        start = stop


def _select_top_k(found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` hits in each band and their zero-based ranks."""
    bands, ids, scores = found
    sorted_hits = found[:, np.lexsort((ids, -scores, bands))]
    band_sizes = np.diff(arrays.run_offsets(sorted_hits[0]))
    ranks = arrays.concat_ranges(np.zeros_like(band_sizes), band_sizes)
    return sorted_hits[:, ranks < k], ranks[ranks < k]
