"""Coverage bitmaps over a small, fixed range of slots, such as days of a year or study months."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    bit_or,
    call_function,
    coalesce,
    concat,
    floor,
    instr,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    reverse,
    split,
    struct,
    substring,
    try_divide,
    try_element_at,
    when,
)

from aftergale.functions.columns import ColumnOrName

_WORD_BITS = 62


def coverage_bitmap(slot: ColumnOrName, size: int) -> Column:
    """Aggregate slot indices from 0 to ``size - 1`` into a bit string: 1 if present, 0 if missing.

    The aggregation state is a few words per group, regardless of row count.
    """
    word_index = floor(try_divide(slot, lit(_WORD_BITS)))
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), pmod(slot, _WORD_BITS))
    words = [
        coalesce(bit_or(when(word_index == start // _WORD_BITS, bit_mask)), lit(0))
        for start in range(0, size, _WORD_BITS)
    ]
    bit_strings = [reverse(lpad(F.bin(word), _WORD_BITS, "0")) for word in words]
    return substring(concat(*bit_strings), 1, size)


def find_gaps(bitmap: ColumnOrName) -> Column:
    """Return the runs of missing slots in a ``coverage_bitmap`` as ``(start, length)`` structs."""
    empty_gaps = array().cast("array<struct<start: int, length: int>>")

    def append_gap(acc: Column, segment: Column) -> Column:
        prev_gap = try_element_at(acc, lit(-1))
        leading_ones = instr(segment, "0") - 1
        start = coalesce(prev_gap["start"] + prev_gap["length"], lit(0)) + leading_ones
        gap = struct(
            start.alias("start"), (length(segment) - leading_ones).alias("length")
        )
        return array_append(acc, gap)

    return aggregate(
        regexp_extract_all(bitmap, lit(r"\G1*+0+"), 0), empty_gaps, append_gap
    )


def longest_gap(bitmap: ColumnOrName) -> Column:
    """Return the length of the longest run of missing slots in a ``coverage_bitmap``."""
    return length(array_max(split(bitmap, "1+")))
