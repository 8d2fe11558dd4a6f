"""Deterministically shuffle a corpus into shards using only built-in Spark functions.

Rows are numbered, and a keyed Feistel network permutes the row numbers (Black and Rogaway, "Ciphers
with arbitrary finite domains", 2002). A row's shard and slot depend only on its row number, the row
count and the seed. The mapping is invertible and needs no lookup table.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)

from aftergale.operators.numbering import number_rows, unpack_row

FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers from 0 to ``size - 1``.

    The network permutes the cells of a near-square grid just large enough for ``size`` values. The
    few out-of-range results are handled by cycle walking: the network is reapplied until the value
    is back in range.
    """

    size: int
    seed: int = 0

    def forward(self, row_number: Column) -> Column:
        """Map a row number to its shuffled position."""
        return self._walk(row_number, self._encrypt)

    def backward(self, position: Column) -> Column:
        """Map a shuffled position back to its row number, inverting ``forward``."""
        return self._walk(position, self._decrypt)

    @property
    def _grid(self) -> tuple[int, int]:
        height = max(1, math.isqrt(self.size))
        return height, max(1, -(-self.size // height))

    def _walk(self, value: Column, permute: Callable[[Column], Column]) -> Column:
        # Cycle walking never revisits a padding cell, so their count bounds the iterations. There
        # are fewer than sqrt(size) of them, and at most that many values need cycle walking.
        n_padding_cells = math.prod(self._grid) - self.size
        initial = permute(value.cast("bigint"))
        cycle_walked = aggregate(
            array_repeat(initial, n_padding_cells),
            initial,
            lambda cell, _: when(cell < self.size, cell).otherwise(permute(cell)),
        )
        return when(initial < self.size, initial).otherwise(cycle_walked)

    def _encrypt(self, cell: Column) -> Column:
        height, width = self._grid

        def encrypt_round(cell: Column, round_key: Column) -> Column:
            left = _integer_divide(cell, width)
            right = cell % width
            return right * height + pmod(left + self._noise(round_key, right), height)

        return aggregate(lit(list(range(FEISTEL_ROUNDS))), cell, encrypt_round)

    def _decrypt(self, cell: Column) -> Column:
        height, width = self._grid

        def decrypt_round(cell: Column, round_key: Column) -> Column:
            right = _integer_divide(cell, height)
            return pmod(cell - self._noise(round_key, right), height) * width + right

        return aggregate(
            lit(list(reversed(range(FEISTEL_ROUNDS)))), cell, decrypt_round
        )

    def _noise(self, round_key: Column, half: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("bigint"), round_key, half), self._grid[0]
        )


def assign_shards(
    documents: DataFrame, n_shards: int, seed: int = 0, text_hash: str | None = None
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, contiguous from 0.

    Shard sizes differ by at most one row, and the result is independent of input partitioning and
    order. Rows are numbered by ``doc_id`` (nulls first) and then by text hash. Every row gets a
    unique slot, including duplicates and rows with null, empty or long text; rows that tie on both
    sort keys are interchangeable. Existing ``shard`` and ``slot`` columns are overwritten; other
    columns pass through. Empty input returns an empty result.

    To avoid shuffling the text, replace it with a column holding its ``xxhash64`` and pass that
    column's name as ``text_hash``.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    content_hash = col(text_hash) if text_hash else xxhash64("text")
    numbered = number_rows(documents, col("doc_id"), content_hash)
    permutation = FeistelPermutation(numbered.count(), seed)
    shuffled = numbered.select(
        "row", permutation.forward(col("number")).alias("position")
    )
    position = col("position")
    return unpack_row(
        shuffled,
        {
            "shard": (position % n_shards).cast("int"),
            "slot": _integer_divide(position, n_shards),
        },
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file names sorting in slot order."""
    sharded.orderBy("shard", "slot").write.parquet(path, partitionBy="shard")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("bigint"))
