"""Tokenization of text batches within a task, processed in chunks to bound memory use."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, regexp_extract_all
from pyspark.sql.types import StructType

from aftergale.functions.columns import ColumnOrName
from aftergale.llm import arrays

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Bytes of text a task processes at a time. A longer text is processed whole.
CHUNK_BYTES = 3 << 20
# Maximum size of the Arrow batches sent to Python, unless the session already sets a limit.
BATCH_BYTES = 2 * CHUNK_BYTES
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_ASCII_NON_LETTERS = arrays.byte_lookup_table(
    bytes(set(range(128)) - set(string.ascii_letters.encode()))
)
_NON_LETTER_TO_SPACE = np.where(_ASCII_NON_LETTERS, ord(" "), np.arange(256)).astype(
    np.uint8
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def tokenize(text: ColumnOrName) -> Column:
    """Split a text column into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def total_text_bytes(texts_df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes. Triggers a Spark job."""
    return texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def text_chunks(
    batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches with a ``text`` column into chunks of about ``size`` bytes."""
    for batch in batches:
        for row_slice in arrays.slice_by_size(text_sizes(batch["text"]), size):
            yield batch[row_slice]


def apply_text_udf(
    texts_df: DataFrame,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_columns: Column
) -> Column:
    """Apply a vectorized function to ``text`` and ``extra_columns`` as a chunked Arrow UDF."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        _release_memory()
        slices = arrays.slice_by_size(text_sizes(columns[0]), CHUNK_BYTES)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    _limit_arrow_batch_size(texts_df.sparkSession)
    return arrow_udf(apply_in_chunks, return_type)(
        col("text").cast("string"), *extra_columns
    )


def map_texts(
    texts_df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` over texts, limiting batch size and releasing unused memory."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from func(batches)
        _release_memory()

    _limit_arrow_batch_size(texts_df.sparkSession)
    return texts_df.mapInArrow(process_partition, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a default limit, as text batches would reach 64 MB and are copied repeatedly off-heap."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def _release_memory() -> None:
    """Release unused Arrow memory so reused Python workers don't retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: each word's ``vocabulary`` index and each text's word count."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace without normalizing. Null texts produce no words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_non_empty = text_sizes(tokens) > 0
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        counts = np.diff(
            arrays.lengths_to_offsets(is_non_empty)[token_lists.offsets.to_numpy()]
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @classmethod
    def letter_runs(cls, texts: pa.Array) -> "Words":
        """Extract lowercased runs of Unicode letters and their combining marks."""
        data, offsets = arrays.get_bytes_and_offsets(texts.fill_null(""))
        pretokens = cls.split(
            arrays.to_binary_array(_NON_LETTER_TO_SPACE[data], offsets).view(pa.utf8())
        )
        # Process non-ASCII characters only once per distinct word.
        lowercased = pc.utf8_lower(pretokens.vocabulary)
        subtokens = cls.split(
            pc.replace_substring_regex(lowercased, r"^\pM+|[^\pL\pM]\pM*", " ")
        )
        lengths = subtokens.counts[pretokens.codes]
        codes = subtokens.codes[
            arrays.concat_ranges(subtokens.bounds[pretokens.codes], lengths)
        ]
        return cls(
            subtokens.vocabulary,
            codes,
            np.diff(arrays.lengths_to_offsets(lengths)[pretokens.bounds]),
        )

    @property
    def bounds(self) -> np.ndarray:
        """The start offset of each text in ``codes``, followed by the total word count."""
        return arrays.lengths_to_offsets(self.counts)

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (text index, word code, count) arrays, ordered by text."""
        return arrays.count_pairs(arrays.parent_indices(self.counts), self.codes)

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each n-gram of ``width`` words, and the n-gram count per text.

        With ``keep_short``, a non-empty text shorter than ``width`` words counts as one n-gram.
        """
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        # Zero-pad each text so that a short text's n-gram does not extend into the next text.
        offsets = arrays.lengths_to_offsets(self.counts + width)
        padded = np.zeros(offsets[-1] + width, dtype=np.uint64)
        padded[arrays.concat_ranges(offsets[:-1], self.counts)] = word_hashes[
            self.codes
        ]
        ngram_hashes = np.zeros(offsets[-1], dtype=np.uint64)
        for shift in range(width):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += padded[shift : shift + len(ngram_hashes)]
        ngram_counts = np.maximum(
            self.counts - width + 1, keep_short & (self.counts > 0)
        )
        return (
            arrays.mix64(
                ngram_hashes[arrays.concat_ranges(offsets[:-1], ngram_counts)]
            ),
            ngram_counts,
        )
