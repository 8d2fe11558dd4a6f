"""Brute-force reference implementations of deduplication and shuffling."""

import math
import struct
from itertools import combinations

import numpy as np
import xxhash


def words(text: str | None) -> list[bytes]:
    """Encode the text as UTF-8 and split it on ASCII whitespace."""
    return (text or "").encode().split()


def windows(tokens: list[bytes], width: int) -> list[tuple]:
    """Return all sliding windows of ``width`` consecutive tokens."""
    return list(zip(*(tokens[offset:] for offset in range(width))))


def remove_repeated_substrings(rows: list[tuple], width: int) -> list[tuple]:
    """Return each row's id, word count, removed word count and deduplicated text."""
    min_id_by_window = {}
    rows_with_id = [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
    for doc_id, text in sorted(rows_with_id, reverse=True):
        min_id_by_window.update(dict.fromkeys(windows(words(text), width), doc_id))
    results = []
    for doc_id, text in rows:
        tokens = words(text)
        removed_mask = np.zeros(len(tokens), dtype=bool)
        for start, window in enumerate(windows(tokens, width)):
            removed_mask[start : start + width] |= (
                doc_id is not None and min_id_by_window[window] < doc_id
            )
        remaining_text = b" ".join(
            word for word, is_removed in zip(tokens, removed_mask) if not is_removed
        )
        results.append((doc_id, len(tokens), int(removed_mask.sum()), remaining_text))
    return results


def near_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    """Return each row's id, shingle count, smallest id in its group and whether the ids match."""
    tokenized_docs = [[word.lower() for word in words(text)] for _, text in rows]
    shingle_sets = [
        set(windows(tokens, min(5, len(tokens)))) for tokens in tokenized_docs
    ]
    labels = np.arange(len(rows))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 75 * (len(left) + len(right) - n_shared):
            labels[labels == labels[j]] = labels[i]
    results = []
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [rows[index][0] for index in np.flatnonzero(labels == label)]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        results.append((doc_id, len(shingles), min_id, min_id == doc_id))
    return results


def shuffled_position(position: int, size: int, seed: int = 0) -> int:
    """Apply eight Feistel rounds on a near-square grid, cycle-walking until in range."""
    height = math.isqrt(size)
    width = -(-size // height)
    while True:
        for round_key in range(8):
            left, right = divmod(position, width)
            # Spark's xxhash64 starts with seed 42 and seeds each value's hash with the previous hash.
            round_hash = 42
            for value in (
                struct.pack("<q", seed),
                struct.pack("<i", round_key),
                struct.pack("<q", right),
            ):
                round_hash = xxhash.xxh64_intdigest(value, round_hash)
            position = (
                right * height + (left + round_hash - (round_hash >> 63 << 64)) % height
            )
        if position < size:
            return position
