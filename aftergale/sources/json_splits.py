"""Split a large JSON object into smaller documents at object boundaries in its top-level arrays.

Each split gets a prefix and suffix as needed to make it a standalone document, and all splits are
well formed only if the original is. A split that starts inside an array holds the continuation in
its ``RESUMED`` field. One that ends inside an array appends a sentinel with the field ``UNFINISHED``.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, length, lit, substring, when

from aftergale.sources.blocks import (
    BLOCK_KEYS,
    read_blocks,
    align_to_record_boundaries,
    sum_preceding_blocks,
)
from aftergale.storage.scratch import stage

# JSON may have no newlines, so Spark's text reader uses this as the line separator instead.
SEPARATOR = "{"
RESUMED = "__resumed_list__"
UNFINISHED = "__unfinished_list__"

_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_NEXT_OBJECT = re.compile(rb",\s*\{")
# Nesting depth of an object in a top-level array: the root brace, the bracket, then its own brace.
_ELEMENT_DEPTH = 3


def split_documents(fragments_df: DataFrame) -> DataFrame:
    """Return the block keys, ``is_first`` and ``content`` for each split of files read with ``SEPARATOR``."""
    summary_udf = arrow_udf(
        _summarise_blocks, "quotes long, steps_outside long, steps_inside long"
    )
    blocks_df = stage(
        read_blocks(fragments_df, SEPARATOR).withColumn(
            "summary", summary_udf("content")
        )
    )
    quote_state_df = blocks_df.withColumn(
        "inside", sum_preceding_blocks(col("summary.quotes")) % 2 == 1
    )
    depth_delta = when(col("inside"), col("summary.steps_inside"))
    depth = sum_preceding_blocks(depth_delta.otherwise(col("summary.steps_outside")))
    states_df = quote_state_df.select(*BLOCK_KEYS, "inside", depth.alias("depth"))
    splits_df = align_to_record_boundaries(
        blocks_df,
        states_df,
        arrow_udf(_find_first_boundaries, "int")("content", "inside", "depth"),
    )

    prefix = when(col("is_first"), "").otherwise(f'{{"{RESUMED}":[{{')
    suffix = when(col("is_last"), "").otherwise(f'{{"{UNFINISHED}":true}}]}}')
    without_separator = substring("content", lit(1), length("content") - 1).cast(
        "string"
    )
    content = concat(prefix, without_separator, suffix)
    return splits_df.select(*BLOCK_KEYS, "is_first", content.alias("content"))


def _summarise_blocks(contents: pa.Array) -> pa.Array:
    """Return each block's quote count and its net depth change if it starts outside or inside a string."""
    rows = []
    for content in contents:
        _, depth_deltas, is_quoted, quote_count = _scan_brackets(content.as_py())
        delta_outside = depth_deltas[~is_quoted].sum()
        delta_inside = depth_deltas[is_quoted].sum()
        rows.append(
            {
                "quotes": quote_count,
                "steps_outside": delta_outside,
                "steps_inside": delta_inside,
            }
        )
    return pa.array(rows)


def _find_first_boundaries(
    contents: pa.Array, insides: pa.Array, depths: pa.Array
) -> pa.Array:
    columns = (column.to_pylist() for column in (contents, insides, depths))
    return pa.array(map(_find_first_boundary, *columns), pa.int32())


def _find_first_boundary(content: bytes, inside: bool, depth: int) -> int | None:
    """Return the byte offset just past the first ``{`` that follows a comma in a top-level array, if any."""
    offsets, depth_deltas, is_quoted, _ = _scan_brackets(content)
    offsets = offsets[is_quoted == inside]
    depth_deltas = depth_deltas[is_quoted == inside]
    boundaries = set(
        (offsets[depth + np.cumsum(depth_deltas) == _ELEMENT_DEPTH] + 1).tolist()
    )
    match_ends = (match.end() for match in _NEXT_OBJECT.finditer(content))
    return next((end for end in match_ends if end in boundaries), None)


def _scan_brackets(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return each bracket's offset, depth delta and preceding quote parity, plus the total quote count."""
    byte_values = np.frombuffer(_ESCAPE.sub(b"__", content), np.uint8)
    quote_offsets = np.flatnonzero(byte_values == ord('"'))
    bracket_offsets = np.flatnonzero(np.isin(byte_values, list(b"{[]}")))
    depth_deltas = np.where(np.isin(byte_values[bracket_offsets], list(b"{[")), 1, -1)
    return (
        bracket_offsets,
        depth_deltas,
        np.searchsorted(quote_offsets, bracket_offsets) % 2 == 1,
        len(quote_offsets),
    )
