"""Substring deduplication: remove passages that already occur in an earlier document.

Each document is factorised with relative Lempel-Ziv against the blocks of all documents with a
smaller id; ``block_index`` finds the candidate blocks. The factors are the duplicate spans.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
)

from aftergale.llm import arrays
from aftergale.llm.block_index import find_block_links, get_block_texts
from aftergale.llm.lempel_ziv import Factor, factorise
from aftergale.llm.words import CHUNK_BYTES, Words, text_sizes
from aftergale.operators.numbering import unpack_row, pack_row
from aftergale.storage.scratch import releasing_shuffles, stage

MIN_WORDS = 13

_SPAN_FIELDS = ("first_word", "n_words", "source_id", "source_word")
_RESULT = (
    "struct<text: string, n_words: bigint, n_removed: bigint, spans: array<struct<"
    + ", ".join(f"{name}: bigint" for name in _SPAN_FIELDS)
    + ">>>"
)
_WHITE_SPACE = arrays.byte_lookup_table(b" \t\n\v\f\r")


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove each run of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and matched exactly, always against the original input.
    ``text`` is replaced by the remaining text, with its formatting preserved. Adds ``n_words``
    (before removal), ``n_removed`` and ``spans``: each removed passage's ``first_word`` and
    ``n_words``, plus the ``source_id`` and ``source_word`` of a match in the input.

    Null or empty texts are unchanged and have zero words. Long texts are never truncated, and
    repeats within a document are kept. Rows that share a ``doc_id`` are not deduplicated against
    each other, and rows with a null ``doc_id`` are excluded from matching. Other columns pass
    through unless a new column has the same name. Empty input produces empty output.
    """
    packed_df = documents.select(
        col("doc_id").cast("bigint"),
        col("text").cast("string"),
        pack_row(documents).withField("text", lit("")).alias("row"),
    )
    keyed_df = packed_df.filter(isnotnull("doc_id"))
    texts = keyed_df.select("doc_id", "text")
    # The index is larger than the texts, so release its shuffle data before shuffling them.
    with releasing_shuffles(documents.sparkSession):
        links = stage(find_block_links(texts, min_words))
    blocks = links.join(
        get_block_texts(texts, links, min_words).distinct(), ["source_id", "block"]
    )
    block = struct("source_id", "first_word", "words")
    references = blocks.groupBy("doc_id").agg(
        sort_array(collect_list(block)).alias("blocks")
    )
    with_blocks_df = keyed_df.join(references, "doc_id", "left").unionByName(
        packed_df.filter(isnull("doc_id")), allowMissingColumns=True
    )

    @arrow_udf(_RESULT)
    def deduplicate_texts(texts: pa.Array, blocks: pa.Array) -> pa.Array:
        return _parse_batch(texts, blocks, min_words)

    deduplicated_df = with_blocks_df.select(
        "row", deduplicate_texts("text", "blocks").alias("result")
    )
    result = col("result")
    return unpack_row(
        deduplicated_df.withColumn("row", col("row").withField("text", result["text"])),
        {name: result[name] for name in ("n_words", "n_removed", "spans")},
    )


def _parse_batch(texts: pa.Array, blocks: pa.ListArray, min_words: int) -> pa.Array:
    n_blocks = blocks.value_lengths().fill_null(0).to_numpy()
    block_byte_offsets = arrays.lengths_to_offsets(
        text_sizes(blocks.flatten().field("words"))
    )
    row_sizes = text_sizes(texts) + np.diff(
        block_byte_offsets[arrays.lengths_to_offsets(n_blocks)]
    )
    return pa.concat_arrays(
        [
            _parse_chunk(texts[rows], blocks[rows].flatten(), n_blocks[rows], min_words)
            for rows in arrays.slice_by_size(row_sizes, CHUNK_BYTES)
        ]
    )


def _parse_chunk(
    texts: pa.Array, blocks: pa.Array, n_blocks: np.ndarray, min_words: int
) -> pa.Array:
    words = Words.split(pa.concat_arrays([texts, blocks.field("words")]))
    doc_indices, *spans = _spans(
        factorise(words, arrays.parent_indices(n_blocks), min_words), blocks
    )
    first_words, lengths = spans[:2]
    span_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    output_texts = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    for row in np.unique(doc_indices):
        span_slice = slice(span_offsets[row], span_offsets[row + 1])
        output_texts[row] = b"".join(
            _iter_text_outside_spans(
                output_texts[row], first_words[span_slice], lengths[span_slice]
            )
        )
    columns = {
        "text": pa.array(output_texts, pa.binary()).view(pa.string()),
        "n_words": words.counts[: len(texts)],
        "n_removed": np.diff(arrays.lengths_to_offsets(lengths)[span_offsets]),
        "spans": arrays.to_list_array(
            pa.StructArray.from_arrays(spans, _SPAN_FIELDS), span_offsets
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _spans(factors: Iterable[Factor], blocks: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each span's document index and fields, merging contiguous factors across blocks."""
    factor_matrix = np.array(list(factors), dtype=np.int64).reshape(
        -1, len(Factor._fields)
    )
    doc_indices, starts, lengths, block_indices, offsets = factor_matrix.T
    source_ids = blocks.field("source_id").to_numpy()[block_indices]
    source_starts = blocks.field("first_word").to_numpy()[block_indices] + offsets
    cum_lengths = arrays.lengths_to_offsets(lengths)
    run_offsets = arrays.run_offsets(
        doc_indices,
        source_ids,
        starts - cum_lengths[:-1],
        source_starts - cum_lengths[:-1],
    )
    run_starts = run_offsets[:-1]
    return (
        doc_indices[run_starts],
        starts[run_starts],
        np.diff(cum_lengths[run_offsets]),
        source_ids[run_starts],
        source_starts[run_starts],
    )


def _iter_text_outside_spans(
    text: bytes, first_words: np.ndarray, lengths: np.ndarray
) -> Iterator[bytes]:
    """Yield the text outside the given spans, dropping each span's trailing whitespace."""
    is_space = _WHITE_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    removed_ranges = zip(word_starts[first_words], word_starts[first_words + lengths])
    for (_, start), (stop, _) in pairwise(
        [(0, 0), *removed_ranges, (len(text), len(text))]
    ):
        yield text[start:stop]
