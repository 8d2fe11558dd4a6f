"""Pack documents into training sequences without splitting any document that fits in one.

Applies best-fit decreasing bin packing to the whole corpus, as in Ding et al., "Fewer truncations
improve language modeling" (2024). Spark ranks the pieces by length and builds a length histogram.
The histogram determines the packing plan, and each piece's position is computed from its rank.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from aftergale.errors import InputError
from aftergale.llm import arrays
from aftergale.llm.best_fit import Placement, best_fit_decreasing
from aftergale.llm.tokens import encode_batches
from aftergale.llm.words import map_texts
from aftergale.operators.numbering import number_rows, unpack_row
from aftergale.operators.tables import literal_table
from aftergale.storage.scratch import stage

SEQUENCE_TOKENS = 2048


def split_into_pieces(
    documents: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length`` and
    ``token_ids`` (little-endian uint32). A null or empty text yields one piece containing only
    ``end_id``. Every row is treated as a document, even if its ``doc_id`` is null or duplicated.
    Other columns are dropped, and empty input returns an empty result.
    """
    texts = documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return map_texts(
        texts,
        partial(_encode_and_split, tokenizer_json, end_id, capacity),
        "doc_id bigint, piece int, start bigint, length bigint, token_ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both contiguous from 0.

    ``pieces`` is read twice, so stage it if it is expensive to compute. Ties on ``length`` are
    broken by ``doc_id`` and ``piece``, and duplicate rows are placed separately. Existing
    ``sequence_id`` and ``offset`` columns are overwritten; other columns pass through. Empty input
    returns an empty result.

    Raises ``InputError`` if a length is null, non-positive or greater than ``capacity``.
    """
    ranked = number_rows(pieces, -col("length"), col("doc_id"), col("piece"))
    length = col("row.length")
    # Safe to collect: at most one row per valid length, plus one for all invalid lengths.
    histogram = dict(
        ranked.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise InputError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = literal_table(
        pieces.sparkSession, best_fit_decreasing(histogram, capacity), schema
    )

    index = col("number") - col("first_item")
    join_condition = (length == col("length")) & (index >= 0) & (index < col("items"))
    placement_columns = {
        "sequence_id": col("first_bin") + call_function("div", index, col("per_bin")),
        "offset": col("filled") + index % col("per_bin") * col("length"),
    }
    return unpack_row(ranked.join(broadcast(plan), join_condition), placement_columns)


def pack_documents(
    documents: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Run ``split_into_pieces`` and ``pack_pieces``, excluding token ids from the ranking step."""
    raw_pieces = split_into_pieces(documents, tokenizer_json, end_id, capacity)
    pieces = stage(raw_pieces.withColumn("key", monotonically_increasing_id()))
    placements = pack_pieces(pieces.drop("token_ids"), capacity)
    return pieces.join(placements.select("key", "sequence_id", "offset"), "key").drop(
        "key"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``token_ids`` and per-piece ``doc_ids`` and ``lengths``."""
    ordered = array_sort(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(ordered.alias("pieces"))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _encode_and_split(
    tokenizer_json: str, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk, token_ids, token_counts in encode_batches(
        tokenizer_json, end_id, batches
    ):
        n_pieces = -(-token_counts // capacity)
        doc_indices = arrays.parent_indices(n_pieces)
        piece_indices = arrays.concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "token_ids": arrays.to_binary_array(
                    token_ids, arrays.lengths_to_offsets(lengths)
                ),
            }
        )
