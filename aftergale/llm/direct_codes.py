"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Based on Brisaboa, Ladra and Navarro (2013). The first level stores the low-order bits of every
value, and each subsequent level stores the next bits of the values that need them. A bitmap per
level flags the values that continue. A value's rank (the number of set bits before it) is its index
in the next level.

Segment layout, all little-endian::

    "DAC1", number of levels (uint32)
    per level:  bits per chunk (uint32), number of chunks (uint32)
    per level:  the packed chunks, and in all but the last level
                the continuation bitmap,
                the rank directory: number of set bits before every 512th bit (uint32)
"""

import struct
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAGIC = b"DAC1"
RANK_STEP = 512
# Each level adds two small reads per lookup, and a fourth would save very little space.
MOST_LEVELS = 3

_HEADER, _LEVEL = "<4sI", "<II"
_UINT32_DTYPE = np.dtype("<u4")


def encode_segment(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit integers as a DAC segment."""
    remaining = values.astype(_UINT32_DTYPE)
    widths = optimal_bit_widths(remaining)
    header = [struct.pack(_HEADER, MAGIC, len(widths))]
    body = []
    for level, width in enumerate(widths, start=1):
        header.append(struct.pack(_LEVEL, width, len(remaining)))
        bits = np.unpackbits(remaining.view(np.uint8), bitorder="little").reshape(
            -1, 32
        )
        body.append(np.packbits(bits[:, :width], bitorder="little").tobytes())
        if level < len(widths):
            has_more_bits = remaining >= 1 << width
            bitmap = np.packbits(has_more_bits, bitorder="little")
            ranks = np.concatenate(
                [[0], np.cumsum(np.bitwise_count(bitmap), dtype=np.int64)]
            )
            body += [
                bitmap.tobytes(),
                ranks[:: RANK_STEP // 8].astype(_UINT32_DTYPE).tobytes(),
            ]
            remaining = remaining.compress(has_more_bits) >> width
    return b"".join(header + body)


def optimal_bit_widths(values: np.ndarray) -> list[int]:
    """Return the per-level bit widths that minimise the encoded size."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    overhead_bits = 1 + 8 * _UINT32_DTYPE.itemsize / RANK_STEP

    def estimate_size(boundaries: tuple[int, ...]) -> float:
        return sum(
            counts[low] * (high - low + overhead_bits * (high < max_bits))
            for low, high in pairwise(boundaries)
        )

    candidates = (
        (0, *splits, max_bits)
        for n in range(MOST_LEVELS)
        for splits in combinations(range(1, max_bits), n)
    )
    return np.diff(min(candidates, key=estimate_size)).tolist()


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class SegmentReader:
    """Random-access reader for the segment at byte ``offset``. Reads only the bytes it needs."""

    def __init__(self, file: pa.NativeFile, offset: int = 0):
        self._file = file
        header = self._bytes(offset, struct.calcsize(_HEADER))
        magic, n_levels = struct.unpack(_HEADER, header)
        if magic != MAGIC:
            raise ValueError(f"there is no segment of token ids at byte {offset}")
        level_table = self._bytes(
            offset + len(header), n_levels * struct.calcsize(_LEVEL)
        )
        chunks_offset = offset + len(header) + len(level_table)
        self._levels = []
        for width, count in struct.iter_unpack(_LEVEL, level_table):
            bitmap_offset = chunks_offset + _bits_to_bytes(count * width)
            ranks_offset = bitmap_offset + _bits_to_bytes(count)
            self._levels.append(
                _Level(width, count, chunks_offset, bitmap_offset, ranks_offset)
            )
            chunks_offset = (
                ranks_offset
                + (8 * _bits_to_bytes(count) // RANK_STEP + 1) * _UINT32_DTYPE.itemsize
            )

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, 1)[0])

    def read(self, position: int, count: int) -> np.ndarray:
        """Read ``count`` values starting at ``position``."""
        if not 0 <= position <= position + count <= len(self):
            raise IndexError(
                f"{count} numbers from {position} on lie outside the segment"
            )
        return self._read_from(0, position, count)

    def _read_from(self, depth: int, position: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._chunks(level, position, count)
        if depth + 1 < len(self._levels):
            rank, continuation_idx = self._continuation(level, position, count)
            if len(continuation_idx):
                higher_bits = self._read_from(depth + 1, rank, len(continuation_idx))
                values[continuation_idx] |= higher_bits << level.width
        return values

    def _chunks(self, level: _Level, position: int, count: int) -> np.ndarray:
        first_byte, start_bit = divmod(position * level.width, 8)
        end_bit = start_bit + count * level.width
        packed = self._bytes(level.chunks_at + first_byte, _bits_to_bytes(end_bit))
        uint64_windows = np.ndarray(len(packed), "<u8", packed + bytes(8), strides=1)
        bit_offsets = np.arange(start_bit, end_bit, level.width)
        chunks = uint64_windows[bit_offsets >> 3] >> (bit_offsets & 7).astype(np.uint8)
        return chunks.astype(_UINT32_DTYPE) & (1 << level.width) - 1

    def _continuation(
        self, level: _Level, position: int, count: int
    ) -> tuple[int, np.ndarray]:
        """Return the rank at ``position`` and the relative indices of the values that continue."""
        rank_block, start_bit = divmod(position, RANK_STEP)
        rank_bytes = self._bytes(
            level.ranks_at + rank_block * _UINT32_DTYPE.itemsize, _UINT32_DTYPE.itemsize
        )
        packed = self._bytes(
            level.bitmap_at + rank_block * RANK_STEP // 8,
            _bits_to_bytes(start_bit + count),
        )
        bitmap = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little").view(
            bool
        )
        rank = int.from_bytes(rank_bytes, "little") + int(
            np.count_nonzero(bitmap[:start_bit])
        )
        return rank, np.flatnonzero(bitmap[start_bit : start_bit + count])

    def _bytes(self, offset: int, size: int) -> bytes:
        content = self._file.read_at(size, offset)
        if len(content) != size:
            raise OSError("the file of token ids is cut off")
        return content


def _bits_to_bytes(bits: int) -> int:
    return -(-bits // 8)
