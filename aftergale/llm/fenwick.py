"""Locate the n-th unit of a text using a Fenwick tree over fixed-size byte blocks."""

from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa

from aftergale.llm import arrays

BLOCK_BYTES = 128

# A word includes its trailing whitespace, and a line includes its line feed.
Unit = Literal["code_point", "word", "line"]

_UNITS, _CODE_POINTS = 0, 1
_WHITE_SPACE = arrays.byte_lookup_table(b" \t\n\v\f\r")


class FenwickTree:
    """Prefix sums over several counts per block, with vectorised queries.

    Node i stores the sum of the ``i & -i`` blocks ending at the i-th block.
    """

    def __init__(self, counts: np.ndarray):
        self.size = len(counts)
        self._nodes = np.vstack([np.zeros(counts.shape[1], np.int64), counts])
        for span in self._spans():
            self._nodes[2 * span :: 2 * span] += self._nodes[span : -span : 2 * span]

    def totals_before(self, blocks: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums of all counts at each of ``blocks``."""
        totals = self._nodes[blocks]
        nodes = blocks & (blocks - 1)
        while nodes.any():
            totals += self._nodes[nodes]
            nodes &= nodes - 1
        return totals

    def descend(self, column: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the block containing each rank in ``column``, and its exclusive prefix sums.

        Uses binary lifting: advance by every span, longest first, that ends before the target.
        """
        blocks = np.zeros(len(ranks), np.int64)
        totals = self._nodes[blocks]
        for span in reversed(self._spans()):
            next_totals = totals + self._nodes[np.minimum(blocks + span, self.size)]
            can_advance = (blocks + span <= self.size) & (
                next_totals[:, column] <= ranks
            )
            blocks[can_advance] += span
            totals[can_advance] = next_totals[can_advance]
        return blocks, totals

    def _spans(self) -> list[int]:
        return [1 << level for level in range(self.size.bit_length())]


class Offsets(NamedTuple):
    """One offset per text, relative to its start, in both bytes and code points."""

    bytes: np.ndarray
    code_points: np.ndarray


class TextBlockIndex:
    """Fenwick tree index of per-block unit and code point counts over concatenated texts."""

    def __init__(self, texts: pa.Array, unit: Unit):
        content, self._bounds = arrays.get_bytes_and_offsets(texts.fill_null(""))
        n_blocks = len(content) // BLOCK_BYTES + 1
        starts = np.zeros((2, n_blocks * BLOCK_BYTES), dtype=bool)
        starts[_UNITS, : len(content)] = _unit_start_mask(content, unit)
        starts[_CODE_POINTS, : len(content)] = _unit_start_mask(content, "code_point")
        # Mark every text boundary as a start so that a text's last unit ends where the text ends.
        starts[:, self._bounds] = True
        self._starts = starts.reshape(2, n_blocks, BLOCK_BYTES)
        self._tree = FenwickTree(self._starts.sum(axis=2, dtype=np.uint8).T)
        block, offset = np.divmod(self._bounds, BLOCK_BYTES)
        self._before_text = self._tree.totals_before(block) + self._within(
            block, offset
        )

    @property
    def unit_counts(self) -> np.ndarray:
        """The number of units in each text."""
        return np.diff(self._before_text[:, _UNITS])

    def after(self, n_units: np.ndarray) -> Offsets:
        """Return the end offset of the first ``n_units`` units of each text."""
        ranks = self._before_text[:-1, _UNITS] + n_units
        block, prefix_sums = self._tree.descend(_UNITS, ranks)
        running_counts = self._starts[_UNITS, block].cumsum(axis=1, dtype=np.uint8)
        offset = (running_counts > (ranks - prefix_sums[:, _UNITS])[:, None]).argmax(
            axis=1
        )
        counts = prefix_sums + self._within(block, offset) - self._before_text[:-1]
        return Offsets(
            block * BLOCK_BYTES + offset - self._bounds[:-1], counts[:, _CODE_POINTS]
        )

    def _within(self, block: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Count unit and code point starts in the first ``offset`` bytes of each block."""
        return (
            (self._starts[:, block] & (np.arange(BLOCK_BYTES) < offset[:, None]))
            .sum(axis=2)
            .T
        )


def _unit_start_mask(content: np.ndarray, unit: Unit) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a unit, ignoring boundaries between texts."""
    if unit == "code_point":
        return content & 0xC0 != 0x80
    if unit == "line":
        return np.roll(content == ord("\n"), 1)
    is_whitespace = _WHITE_SPACE[content]
    return np.roll(is_whitespace, 1) & ~is_whitespace
