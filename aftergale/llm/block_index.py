"""Corpus-wide index that links each document to matching blocks of earlier documents.

Documents are split into overlapping blocks, and every window in a block is indexed by its
fingerprint. A document is linked to the earliest block containing each of its fingerprints. No
other block could cover additional words, so parsing a document against its linked blocks is
equivalent to parsing it against all earlier documents.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.pandas.types import from_arrow_schema

from aftergale.llm import arrays
from aftergale.llm.words import Words, map_texts, total_text_bytes, text_chunks
from aftergale.operators.tables import get_shuffle_partitions

BLOCK_WINDOWS = 128
# Target amount of input text per index bucket. Each bucket is sorted in memory by a single task.
TEXT_BYTES_PER_BUCKET = 8 << 20

# An entry packs 48 fingerprint bits (its bucket implies more) and a 16-bit block number into one
# integer. Block numbers wrap in documents with millions of words, so an entry can map to several.
_BLOCK_BITS = np.uint64(16)
_BLOCK_CYCLE = 1 << 16

_ENTRY = ["entries", "doc_ids"]
_LINK = ["doc_id", "source_id", "block"]
_BLOCK = pa.schema(
    {
        "source_id": pa.int64(),
        "block": pa.int64(),
        "first_word": pa.int64(),
        "words": pa.string(),
    }
)


def find_block_links(texts: DataFrame, width: int) -> DataFrame:
    """Link each ``doc_id`` to every ``block`` it needs from a smaller ``source_id``.

    False positives are possible and are detected during parsing. A link is missed only if its
    fingerprint collides with an earlier window and no neighbouring window links to the same block.
    """
    total_bytes = total_text_bytes(texts)
    buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(total_bytes / TEXT_BYTES_PER_BUCKET),
    )
    entries = map_texts(texts, partial(_index, width, buckets), _bucket_schema(*_ENTRY))
    links = entries.groupBy("bucket").applyInArrow(
        lambda bucket: _link_bucket(bucket, buckets), _bucket_schema(*_LINK)
    )
    # Deduplicate, since a block's windows hash to many buckets that each emit the same link.
    schema = ", ".join(f"{name} bigint" for name in _LINK)
    return links.groupBy("bucket").applyInArrow(_deduplicate_links, schema)


def get_block_texts(texts: DataFrame, links: DataFrame, width: int) -> DataFrame:
    """Return ``words`` and ``first_word`` for each ``source_id`` and ``block`` in ``links``."""
    linked_blocks = links.groupBy(col("source_id").alias("doc_id")).agg(
        collect_set("block").alias("blocks")
    )
    sources = texts.join(linked_blocks, "doc_id")
    return map_texts(
        sources, partial(_extract_blocks, width), from_arrow_schema(_BLOCK)
    )


def _extract_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        blocks = []
        for source in chunk.to_pylist():
            words = (source["text"] or "").encode().split()
            linked_blocks = set(source["blocks"])
            for block_idx, start in enumerate(
                range(0, len(words) - width + 1, BLOCK_WINDOWS)
            ):
                if (block := block_idx % _BLOCK_CYCLE) in linked_blocks:
                    text = b" ".join(words[start : start + BLOCK_WINDOWS + width - 1])
                    blocks.append(
                        dict(zip(_BLOCK.names, (source["doc_id"], block, start, text)))
                    )
        yield pa.RecordBatch.from_pylist(blocks, _BLOCK)


def _bucket_schema(*names: str) -> str:
    return ", ".join(["bucket bigint", *(f"{name} array<bigint>" for name in names)])


def _pack_buckets(
    keys: np.ndarray, buckets: int, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Partition values by key and return one row of list columns per bucket.

    One row per value would multiply the shuffle size and time.
    """
    bucket = (keys % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    offsets = arrays.run_offsets(bucket[order])
    lists = {
        name: arrays.to_list_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[offsets[:-1]]].astype(np.int64), **lists}
    )


def _unpack_buckets(packed: pa.Table, names: Sequence[str]) -> list[np.ndarray]:
    return [packed[name].combine_chunks().flatten().to_numpy() for name in names]


def _index(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        fingerprints, counts = Words.split(chunk["text"]).windows(width)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts)
        blocks = (
            arrays.concat_ranges(np.zeros_like(counts), counts)
            // BLOCK_WINDOWS
            % _BLOCK_CYCLE
        )
        fingerprints, doc_ids, blocks = _deduplicate_within_chunk(
            fingerprints, doc_ids, blocks
        )
        entries = (fingerprints >> _BLOCK_BITS << _BLOCK_BITS).view(np.int64) | blocks
        yield _pack_buckets(
            fingerprints, buckets, dict(zip(_ENTRY, (entries, doc_ids)))
        )


def _deduplicate_within_chunk(
    fingerprints: np.ndarray, doc_ids: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep each window only for its earliest document in the chunk, and link later ones to it.

    Each link is encoded as two entries sharing a link-specific fingerprint. This avoids skew: a
    passage shared by many documents is spread over all buckets instead of overloading a few.
    """
    first_idx = _find_first_occurrences(fingerprints, doc_ids)
    is_duplicate = doc_ids > doc_ids[first_idx]
    target_ids, source_ids, source_blocks = _drop_adjacent_duplicates(
        doc_ids[is_duplicate],
        doc_ids[first_idx[is_duplicate]],
        blocks[first_idx[is_duplicate]],
    )
    link_fingerprints = _compute_fingerprints([target_ids, source_ids, source_blocks])
    return (
        np.concatenate(
            [fingerprints[~is_duplicate], link_fingerprints, link_fingerprints]
        ),
        np.concatenate([doc_ids[~is_duplicate], source_ids, target_ids]),
        np.concatenate([blocks[~is_duplicate], source_blocks, source_blocks]),
    )


def _link_bucket(bucket: pa.Table, buckets: int) -> pa.Table:
    entries, doc_ids = _unpack_buckets(bucket, _ENTRY)
    first_idx = _find_first_occurrences(entries.view(np.uint64) >> _BLOCK_BITS, doc_ids)
    is_duplicate = doc_ids > doc_ids[first_idx]
    source_idx = first_idx[is_duplicate]
    links = _drop_adjacent_duplicates(
        doc_ids[is_duplicate], doc_ids[source_idx], entries[source_idx] % _BLOCK_CYCLE
    )
    return pa.table(
        _pack_buckets(_compute_fingerprints(links), buckets, dict(zip(_LINK, links)))
    )


def _deduplicate_links(bucket: pa.Table) -> pa.Table:
    links = pa.table(_unpack_buckets(bucket, _LINK), names=_LINK)
    return links.group_by(_LINK, use_threads=False).aggregate([])


def _compute_fingerprints(columns: Sequence[np.ndarray]) -> np.ndarray:
    fingerprints = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        fingerprints = arrays.mix64(fingerprints + column.astype(np.uint64))
    return fingerprints


def _find_first_occurrences(
    fingerprints: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return the index of each fingerprint's first occurrence, by document id and then position."""
    order = np.argsort(fingerprints)
    offsets = arrays.run_offsets(fingerprints[order])
    starts, sizes = offsets[:-1], np.diff(offsets)
    ids = doc_ids[order]
    is_min_id = ids == np.repeat(np.minimum.reduceat(ids, starts), sizes)
    first_per_run = np.minimum.reduceat(np.where(is_min_id, order, len(order)), starts)
    first_idx = np.empty_like(order)
    first_idx[order] = np.repeat(first_per_run, sizes)
    return first_idx


def _drop_adjacent_duplicates(*columns: np.ndarray) -> list[np.ndarray]:
    """Drop consecutive duplicate rows. Windows are in text order, so this catches most of them."""
    starts = arrays.run_offsets(*columns)[:-1]
    return [column[starts] for column in columns]
