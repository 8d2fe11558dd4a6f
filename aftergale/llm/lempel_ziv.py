"""Greedy relative Lempel-Ziv parsing of a batch of documents, each against its reference blocks.

Based on Kuruppu, Puglisi and Zobel (2010), but operates on words and uses a hash index instead of a
suffix array, since only factors of a minimum length are needed.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from aftergale.llm import arrays
from aftergale.llm.words import Words


class Factor(NamedTuple):
    """A match of ``length`` words at ``start`` in ``document`` and ``offset`` in ``block``."""

    document: int
    start: int
    length: int
    block: int
    offset: int


def factorise(
    words: Words, block_doc_ids: np.ndarray, min_words: int
) -> Iterator[Factor]:
    """Yield each document's non-overlapping factors in order; all other words are literals.

    ``words`` holds the documents followed by the blocks, and ``block_doc_ids`` maps each block to
    its document. A factor starts where the next ``min_words`` words are in the index, and extends
    for as long as the document and block match. A purely greedy parse would miss a match that
    starts inside a factor and ends shortly after it, so each boundary is checked for one. Together
    the factors cover exactly the windows of ``min_words`` words that occur in a block.
    """
    n_documents = len(words.counts) - len(block_doc_ids)
    starts, ref_starts = _find_seed_matches(words, block_doc_ids, min_words)
    bounds = words.bounds.tolist()
    text_ids = arrays.parent_indices(words.counts)
    seed_index = parsed_end = 0
    while seed_index < len(starts):
        start = starts[seed_index]
        ref_start = ref_starts[seed_index]
        document = text_ids[start]
        block = text_ids[ref_start]
        max_length = min(bounds[document + 1] - start, bounds[block + 1] - ref_start)
        matches = (
            words.codes[start : start + max_length]
            == words.codes[ref_start : ref_start + max_length]
        )
        end = start + (max_length if matches.all() else matches.argmin())
        if end - start < min_words:
            seed_index += 1
            continue
        factor_start = max(start, parsed_end)
        offset = ref_start + factor_start - start - bounds[block]
        yield Factor(
            document,
            factor_start - bounds[document],
            end - factor_start,
            block - n_documents,
            offset,
        )
        parsed_end = end
        seed_index = bisect_left(
            starts, end, seed_index, min(seed_index + max_length, len(starts))
        )
        straddles_boundary = starts[seed_index - 1] + min_words > end
        seed_index -= int(straddles_boundary)


def _find_seed_matches(
    words: Words, block_doc_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of matching document windows and of their first hash hit in a block."""
    n_documents = len(words.counts) - len(block_doc_ids)
    fingerprints, counts = words.windows(width)
    doc_ids = np.concatenate([np.arange(n_documents), block_doc_ids])
    keys = fingerprints ^ np.repeat(arrays.mix64(doc_ids), counts)
    positions = arrays.concat_ranges(words.bounds[:-1], counts)
    n_doc_windows = counts[:n_documents].sum()

    index_keys, first_seen = np.unique(keys[n_doc_windows:], return_index=True)
    has_blocks = np.bincount(block_doc_ids, minlength=n_documents) > 0
    query_indices = np.flatnonzero(
        np.repeat(has_blocks & (len(index_keys) > 0), counts[:n_documents])
    )
    entries = np.searchsorted(index_keys, keys[query_indices]).clip(
        max=len(index_keys) - 1
    )
    is_match = index_keys[entries] == keys[query_indices]
    return (
        positions[query_indices[is_match]],
        positions[n_doc_windows + first_seen[entries[is_match]]],
    )
