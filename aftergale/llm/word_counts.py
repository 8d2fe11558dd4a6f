"""Exact word counts for a corpus, and a size-bounded vocabulary to distribute to tasks."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, floor, log2, octet_length

from aftergale.llm import arrays
from aftergale.llm.words import Words, map_texts, total_text_bytes, text_chunks

# Additive smoothing constant, which gives unseen words a nonzero probability.
SMOOTHING = 0.1
# Words without a dedicated token ID are hashed by their leading bytes into this many signatures.
SIGNATURES, SIGNATURE_BYTES = 2048, 2
# Longer words are excluded from the vocabulary to bound its size.
MAX_VOCAB_WORD_BYTES = 64
# Number of text chunks a task pre-aggregates before emitting counts to Spark.
CHUNKS_PER_AGGREGATION = 12
# Input bytes per hash bucket, which also bounds the size of a bucket's distinct words.
TEXT_BYTES_PER_BUCKET = 16 << 20


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return Words.split(pc.ascii_lower(texts))


def word_signatures(words: pa.Array) -> np.ndarray:
    """Hash each word's prefix to a signature, a coarse class that needs no vocabulary."""
    data, offsets = arrays.get_bytes_and_offsets(words)
    byte_indices = np.minimum(
        offsets[:-1, None] + np.arange(SIGNATURE_BYTES), offsets[1:, None] - 1
    )
    prefixes = data[byte_indices] @ 256 ** np.arange(SIGNATURE_BYTES)
    return (arrays.mix64(prefixes) % SIGNATURES).astype(np.int16)


def count_words(
    texts_df: DataFrame, bucket_bytes: int = TEXT_BYTES_PER_BUCKET
) -> DataFrame:
    """Return each distinct ``word`` in ``text`` with its ``count`` and ``signature``.

    Map-side aggregation prevents skew from frequent words. Partial counts are hash-partitioned
    into buckets, so Spark shuffles one row per partial aggregate and bucket, not one per word.
    """
    num_buckets = total_text_bytes(texts_df) // bucket_bytes + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            split_lowercase_words(chunk["text"]) for chunk in text_chunks(batches)
        )
        chunk_counts = (
            _Tally(words.vocabulary, np.bincount(words.codes)) for words in tokenized
        )
        for group in batched(chunk_counts, CHUNKS_PER_AGGREGATION):
            yield _Tally.merged(*group).dealt(num_buckets)

    def merge_bucket_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = _Tally(pa.array([], pa.string()), np.empty(0, np.int64))
        for group in batched(batches, CHUNKS_PER_AGGREGATION):
            total = _Tally.merged(total, *map(_Tally.gathered, group))
        yield pa.record_batch(
            [*total, word_signatures(total.words)], ["word", "count", "signature"]
        )

    bucketed_df = map_texts(texts_df.select("text"), count_partition, _Tally.ROWS)
    return bucketed_df.groupBy("bucket").applyInArrow(
        merge_bucket_counts, "word string, count long, signature short"
    )


class _Tally(NamedTuple):
    """Partial word counts, stored as parallel arrays."""

    words: pa.Array
    counts: np.ndarray

    ROWS = "bucket bigint, words array<string>, counts array<bigint>"

    @classmethod
    def merged(cls, *partials: "_Tally") -> "_Tally":
        """Sum partial counts into one entry per distinct word."""
        words, counts = zip(*partials)
        encoded = pa.concat_arrays(words).dictionary_encode()
        totals = np.bincount(encoded.indices, np.concatenate(counts))
        return cls(encoded.dictionary, totals.astype(np.int64))

    @classmethod
    def gathered(cls, batch: pa.RecordBatch) -> "_Tally":
        """Flatten bucket rows produced by ``dealt`` back into words and counts."""
        return cls(
            batch["words"].flatten().cast(pa.string()),
            batch["counts"].flatten().to_numpy(),
        )

    def dealt(self, num_buckets: int) -> pa.RecordBatch:
        """Hash-partition the words and return one row per non-empty bucket."""
        word_bytes = self.words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
        order = np.argsort(bucket_ids, kind="stable")
        offsets = arrays.run_offsets(bucket_ids[order])
        return pa.record_batch(
            {
                "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64),
                "words": arrays.to_list_array(self.words.take(order), offsets),
                "counts": arrays.to_list_array(self.counts[order], offsets),
            }
        )


class Tokens(NamedTuple):
    """A batch of texts encoded as model input, each followed by an end-of-text token."""

    words: Words
    # Vocabulary index (-1 if absent) and signature of each distinct word.
    listed_at: np.ndarray
    signatures: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Corpus totals, the most frequent words, and the mapping from words to token IDs (symbols).

    The first ``modelled`` words in ``listed`` and the end-of-text token have dedicated IDs. All
    other words, including unseen ones, fall back to the ID of their signature.
    """

    listed: pa.Array
    listed_counts: np.ndarray
    modelled: int
    text_count: int
    # Token and distinct word counts per signature, over the whole corpus.
    signature_tokens: np.ndarray
    signature_words: np.ndarray

    @classmethod
    def of(
        cls, counts_df: DataFrame, text_count: int, max_listed: int, max_modelled: int
    ) -> "Vocabulary":
        """Build from ``count_words`` output, collecting only top words and per-signature totals."""
        short_words_df = counts_df.filter(octet_length("word") <= MAX_VOCAB_WORD_BYTES)
        top_words = _most_frequent_words(short_words_df, max(max_listed, max_modelled))
        totals = np.zeros((SIGNATURES, 2), dtype=np.int64)
        signature_totals_df = counts_df.groupBy("signature").agg(
            F.sum("count"), count("*")
        )
        for signature, *sums in signature_totals_df.collect():
            totals[signature] = sums
        words = top_words["word"].combine_chunks()
        word_counts = top_words["count"].to_numpy()
        return cls(
            words, word_counts, min(max_modelled, len(words)), text_count, *totals.T
        )

    @property
    def token_count(self) -> int:
        """The number of tokens in the corpus, including one end-of-text token per text."""
        return int(self.signature_tokens.sum()) + self.text_count

    @property
    def distinct_count(self) -> int:
        """The number of distinct tokens in the corpus, including the end-of-text token."""
        return int(self.signature_words.sum()) + (self.text_count > 0)

    @cached_property
    def signature_masses(self) -> np.ndarray:
        """The total smoothed count of words sharing each signature's ID, plus one unseen word."""
        smoothed_counts = self.signature_tokens + SMOOTHING * (self.signature_words + 1)
        modelled_signatures = word_signatures(self.listed[: self.modelled])
        return smoothed_counts - np.bincount(
            modelled_signatures, self._own_masses, SIGNATURES
        )

    @cached_property
    def symbol_masses(self) -> np.ndarray:
        """The smoothed count of each token ID. IDs are assigned in descending order of count."""
        return -np.sort(-self._masses)

    def tokens(self, texts: pa.Array) -> Tokens:
        """Encode texts as token IDs."""
        words = split_lowercase_words(texts)
        vocab_indices = _lookup_word_indices(self.listed, words.vocabulary)
        signatures = word_signatures(words.vocabulary)
        unranked_ids = np.where(
            self.has_own_symbol(vocab_indices), SIGNATURES + vocab_indices, signatures
        )
        token_ids = np.insert(
            self._symbols[unranked_ids][words.codes],
            words.bounds[1:],
            self._symbols[-1],
        )
        return Tokens(words, vocab_indices, signatures, token_ids, words.counts + 1)

    def has_own_symbol(self, vocab_indices: np.ndarray) -> np.ndarray:
        """Return a mask of the vocabulary indices that have a dedicated token ID."""
        return (vocab_indices >= 0) & (vocab_indices < self.modelled)

    @property
    def symbol_type(self) -> np.dtype:
        """The smallest dtype that can hold every token ID."""
        return np.min_scalar_type(len(self._masses))

    @property
    def _own_masses(self) -> np.ndarray:
        return self.listed_counts[: self.modelled] + SMOOTHING

    @cached_property
    def _masses(self) -> np.ndarray:
        """The smoothed counts of signatures, modelled words and end-of-text, in that order."""
        end_of_text_count = [self.text_count + SMOOTHING]
        return np.concatenate(
            [self.signature_masses, self._own_masses, end_of_text_count]
        )

    @cached_property
    def _symbols(self) -> np.ndarray:
        return np.argsort(np.argsort(-self._masses, kind="stable")).astype(
            self.symbol_type
        )


def _lookup_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each distinct word's vocabulary index, or -1. Hashes the smaller side for speed."""
    if len(vocabulary) <= len(words):
        return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    matches = pc.index_in(vocabulary, words)
    indices = np.full(len(words), -1)
    indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
    return indices


def _most_frequent_words(counts_df: DataFrame, size: int) -> pa.Table:
    """Return the top ``size`` words by descending count, breaking ties lexicographically.

    A minimum count is computed first, so that tasks don't each send their local top ``size`` words.
    """
    magnitude = floor(log2("count")).alias("magnitude")
    min_magnitude, cumulative_words = 0, 0
    for min_magnitude, num_words in sorted(
        counts_df.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (cumulative_words := cumulative_words + num_words) >= size:
            break
    top_words_df = (
        counts_df.filter(magnitude >= min_magnitude)
        .orderBy(desc("count"), "word")
        .limit(size)
    )
    return top_words_df.select("word", "count").toArrow()
