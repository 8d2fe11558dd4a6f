"""Language identification with support for multilingual documents.

Spark counts the byte n-grams of every labelled text. These counts give each word a likelihood per
language, and ``mixture`` infers the languages and proportions that best fit each document.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_distinct, sort_array, struct

from aftergale.errors import InputError
from aftergale.llm import arrays
from aftergale.llm.mixture import infer_proportions
from aftergale.llm.words import (
    Words,
    map_texts,
    apply_text_udf,
    text_chunks,
    text_sizes,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# Width of the n-gram hash. Each language uses 8 bytes per distinct hashed n-gram.
HASH_BITS = 18
# Interpolation weight of the background n-gram distribution over all languages.
SMOOTHING = 0.01
# Floor on a word's relative likelihood, to limit the effect of names, loanwords and typos.
MIN_LIKELIHOOD = 1e-3

# Likelihoods held in memory per pass: distinct words in the current documents, times languages.
_CELLS_PER_PASS = 1 << 18
# Batch size for computing word likelihoods: bytes of text, times languages.
_BYTES_PER_PASS = 1 << 27
_OUTPUT_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "proportions": "map<string, double>",
}


@dataclass(frozen=True)
class LanguageModel:
    """The hashed ``ngrams`` observed in each language and their log-probabilities."""

    languages: tuple[str, ...]
    ngrams: Sequence[np.ndarray]
    log_probabilities: Sequence[np.ndarray]
    # Fallback log-probability of each n-gram for languages in which it was not observed.
    unseen: np.ndarray
    # Log-likelihood gain required to add a language to a document: about two distinctive words.
    penalty: float = 6.0

    @classmethod
    def fit(cls, labelled: DataFrame, max_languages: int = 4096) -> "LanguageModel":
        """Fit the model by counting n-grams in the full ``text`` of every row with a ``lang``.

        Duplicate rows are counted each time. Languages whose texts contain no letters are skipped,
        and empty input gives a model with no languages. Raises ``InputError`` if there are more
        than ``max_languages`` distinct labels, since every task must hold the model in memory.
        """
        texts = labelled.select(col("lang").cast("string"), col("text").cast("string"))
        if texts.agg(count_distinct("lang")).first()[0] > max_languages:
            raise InputError(
                f"lang has over {max_languages} values; is it the right column?"
            )
        partial_counts = map_texts(
            texts.dropna(), _count_ngrams, "lang string, ngram int, n double"
        )
        counts = partial_counts.groupBy("lang", "ngram").agg(
            F.sum("n").cast("float").alias("n")
        )
        sorted_ngrams = sort_array(collect_list(struct("ngram", "n"))).alias("seen")
        profiles = counts.groupBy("lang").agg(sorted_ngrams).toArrow().sort_by("lang")
        ngrams = [
            profile.values.field("ngram").to_numpy() for profile in profiles["seen"]
        ]
        ngram_counts = [
            profile.values.field("n").to_numpy() for profile in profiles["seen"]
        ]

        freqs = [lang_counts / lang_counts.sum() for lang_counts in ngram_counts]
        background = np.full(
            1 << HASH_BITS, 1 / max(sum(map(np.sum, ngram_counts)), 1), np.float32
        )
        for ids, freq in zip(ngrams, freqs):
            background[ids] += freq / len(freqs)
        unseen = SMOOTHING * background
        log_probs = [
            np.log((1 - SMOOTHING) * freq + unseen[ids])
            for ids, freq in zip(ngrams, freqs)
        ]
        return cls(
            tuple(profiles["lang"].to_pylist()), ngrams, log_probs, np.log(unseen)
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and per-language word ``proportions`` for each full text.

        Words best explained by random n-grams, such as those in an unknown script, count towards
        ``und``. ``lang_pred`` is the trained language with the largest proportion, with ties broken
        by name. ``score`` is that proportion, discounted by the probability that a language outside
        the mixture fits equally well, which can happen in very short texts.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
        model has no languages. Only ``text`` is read, so identical texts get identical results.
        Other columns are preserved unless an added column has the same name. Empty input gives an
        empty result.
        """
        prediction = self._verdict(documents)
        return documents.withColumns(
            {name: prediction[name] for name in _OUTPUT_FIELDS}
        )

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.3
    ) -> DataFrame:
        """Filter to rows for which ``identify`` finds a language scoring at least ``min_score``.

        Rows are returned unchanged. A model with no languages cannot score texts, so it only drops
        those that contain no letters.
        """
        if not self.languages:
            return documents.filter(col("text").rlike(r"\p{L}"))
        score = self._verdict(documents)["score"]
        return documents.filter((score > 0) & (score >= min_score))

    def _verdict(self, documents: DataFrame) -> Column:
        fields = ", ".join(f"{name}: {dtype}" for name, dtype in _OUTPUT_FIELDS.items())
        return apply_text_udf(documents, self._identify_chunk, f"struct<{fields}>")

    def _identify_chunk(self, texts: pa.Array) -> pa.Array:
        names = pa.array([UNDETERMINED, *self.languages])
        proportions = np.zeros((len(texts), len(names)))
        top_ids = np.zeros(len(texts), dtype=int)
        scores = np.zeros(len(texts))
        batches = arrays.slice_by_size(text_sizes(texts), _BYTES_PER_PASS // len(names))
        for batch in batches if self.languages else ():
            for rows, weights, monolingual_logliks in self._mixtures(
                Words.letter_runs(texts[batch])
            ):
                proportions[batch][rows] = weights
                top_ids[batch][rows], scores[batch][rows] = _select_top_languages(
                    weights, monolingual_logliks
                )
        rows, lang_ids = np.nonzero(proportions)
        offsets = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
        proportion_maps = pa.MapArray.from_arrays(
            offsets, names.take(lang_ids), proportions[rows, lang_ids]
        )
        columns = [names.take(top_ids), pa.array(scores), proportion_maps]
        return pa.StructArray.from_arrays(columns, list(_OUTPUT_FIELDS))

    def _mixtures(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        likelihoods = self._word_likelihoods(words.vocabulary)
        text_ids, codes, counts = words.frequencies()
        offsets = arrays.run_offsets(text_ids)
        sizes = np.diff(offsets)
        for text_slice in arrays.slice_by_size(
            sizes * len(likelihoods), _CELLS_PER_PASS
        ):
            word_slice = slice(offsets[text_slice.start], offsets[text_slice.stop])
            batch_likelihoods = likelihoods.take(codes[word_slice], axis=1).astype(
                np.float64
            )
            mixtures = infer_proportions(
                batch_likelihoods, counts[word_slice], sizes[text_slice], self.penalty
            )
            yield text_ids[offsets[text_slice]], *mixtures

    def _word_likelihoods(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's likelihood under ``und`` and then each language, scaled by its max."""
        logliks = np.zeros((1 + len(self.languages), len(vocabulary)), np.float32)
        for ngrams, counts in _hash_ngrams(vocabulary):
            logliks[0] -= counts * np.log(1 << HASH_BITS)
            word_ids = np.flatnonzero(counts)
            starts = arrays.lengths_to_offsets(counts)[word_ids]
            for lang_logliks, ngram_ids, log_probs in zip(
                logliks[1:], self.ngrams, self.log_probabilities
            ):
                lookup = self.unseen.copy()
                lookup[ngram_ids] = log_probs
                lang_logliks[word_ids] += np.add.reduceat(lookup[ngrams], starts)
        # N-grams of different orders overlap, so average their log-likelihoods instead of summing.
        return np.maximum(
            np.exp((logliks - logliks.max(axis=0)) / MAX_NGRAM_LENGTH), MIN_LIKELIHOOD
        )


def _select_top_languages(
    proportions: np.ndarray, monolingual_logliks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top trained language by proportion, falling back to likelihood, and its score."""
    excluded_likelihood = np.exp(
        monolingual_logliks - monolingual_logliks.max(axis=1, keepdims=True)
    ).sum(axis=1, where=proportions == 0)
    max_proportion = proportions[:, 1:].max(axis=1)
    top_ids = np.where(max_proportion[:, None] > 0, proportions, monolingual_logliks)[
        :, 1:
    ].argmax(axis=1)
    return top_ids + 1, max_proportion / (1 + excluded_likelihood)


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the hashed n-grams of the space-padded words and the count per word."""
    space = pa.scalar(" ", vocabulary.type)
    content, offsets = arrays.get_bytes_and_offsets(
        pc.binary_join_element_wise(space, space, vocabulary)
    )
    packed = np.zeros(len(content), np.uint32)
    for order in range(1, MAX_NGRAM_LENGTH + 1):
        packed = packed[: len(content) - order + 1] << 8 | content[order - 1 :]
        counts = np.maximum(np.diff(offsets) - order + 1, 0)
        ngrams = packed[arrays.concat_ranges(offsets[:-1], counts)]
        yield (ngrams * np.uint32(0x9E3779B1) >> 32 - HASH_BITS).astype(np.intp), counts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: (np.zeros(0, np.int32), np.zeros(0)))
    for chunk in text_chunks(batches):
        for language in pc.unique(chunk["lang"]).to_pylist():
            words = Words.letter_runs(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )
            word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            histogram = np.zeros(1 << HASH_BITS)
            histogram.put(*totals[language])
            for ngrams, counts in _hash_ngrams(words.vocabulary):
                histogram += np.bincount(
                    ngrams, np.repeat(word_counts, counts), 1 << HASH_BITS
                )
            ngram_ids = np.flatnonzero(histogram).astype(np.int32)
            totals[language] = ngram_ids, histogram[ngram_ids]
    for language, (ngram_ids, counts) in totals.items():
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(ngram_ids)),
                "ngram": ngram_ids,
                "n": counts,
            }
        )
