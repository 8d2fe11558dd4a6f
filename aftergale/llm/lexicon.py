"""Term matching, and lexicon induction of class marker terms from labelled texts.

A term is a lowercase word or a stem. Stems are fixed-length word prefixes, which cover a word's
inflections in any language. A group of duplicates counts as one text containing all their terms.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    xxhash64,
)

from aftergale.llm import arrays
from aftergale.llm.near_duplicates import group_near_duplicates
from aftergale.llm.rows import coalesce_narrow_table
from aftergale.llm.words import Words, map_texts, text_chunks
from aftergale.operators.tables import union_by_name
from aftergale.storage.scratch import stage, staged

STEM_LENGTHS = (4, 6)
# A candidate term must occur in at least two positive texts and have at least this precision.
MIN_PRECISION = 0.7
# Minimum credit, summed over positive texts, for a term to be selected as a marker.
MIN_CREDIT = 0.5

_CREDIT_STEPS = 2


@dataclass(frozen=True)
class CueMatcher:
    """A matcher for terms and RE2 patterns. Cue ids number the terms first, then the patterns."""

    terms: Sequence[str]
    patterns: Sequence[str]

    def __len__(self) -> int:
        return len(self.terms) + len(self.patterns)

    def find(self, texts: pa.Array) -> pa.ListArray:
        """Return the ids of the cues found in each text, in ascending order."""
        words = Words.letter_runs(texts)
        terms = pa.array(self.terms, words.vocabulary.type)
        word_text_ids = arrays.parent_indices(words.counts)
        matches = []
        for forms in _term_forms(words.vocabulary):
            term_ids = pc.index_in(forms, terms).fill_null(-1).to_numpy()[words.codes]
            matches.append((word_text_ids[term_ids >= 0], term_ids[term_ids >= 0]))
        for cue_id, pattern in enumerate(self.patterns, start=len(self.terms)):
            matched_rows = np.flatnonzero(
                pc.match_substring_regex(texts, pattern).fill_null(False)
            )
            matches.append((matched_rows, np.full(len(matched_rows), cue_id)))
        text_ids, cue_ids, _ = arrays.count_pairs(*map(np.concatenate, zip(*matches)))
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return arrays.to_list_array(cue_ids.astype(np.int32), offsets)


@contextmanager
def grouped_copies(labelled: DataFrame) -> Iterator[DataFrame]:
    """Deduplicate on ``text`` and ``label``, adding a ``copies`` count and a ``group`` id.

    Positive near-duplicates share a group. Counting them separately would make all their words
    look predictive.
    """
    distinct_df = labelled.groupBy("text", "label").agg(count("*").alias("copies"))
    with staged(
        coalesce_narrow_table(
            distinct_df.withColumn("doc_id", xxhash64("text", "label"))
        )
    ) as texts:
        groups = group_near_duplicates(texts.filter("label = 1")).select(
            "doc_id", "component_id"
        )
        with staged(coalesce_narrow_table(groups)) as groups:
            grouped_df = texts.join(broadcast(groups), "doc_id", "left")
            group = coalesce("component_id", "doc_id").alias("group")
            yield grouped_df.select("text", "label", "copies", group)


def compute_term_credits(grouped_df: DataFrame) -> DataFrame:
    """Compute the ``credit`` of each ``term`` associated with ``label`` 1 in ``grouped_copies``.

    Any rare word in a positive text looks predictive, so each positive text distributes one unit
    of credit among its terms, in proportion to their precision and the credit they get from other
    texts. Incidental terms receive almost none. Texts with the same term set share a single unit.
    """
    postings = map_texts(
        grouped_df.filter("label = 1"), _list_terms, "term string, group bigint"
    )
    candidates = stage(
        coalesce_narrow_table(
            _filter_candidate_terms(postings.distinct(), grouped_df.filter("label = 0"))
        )
    )
    candidate_postings = stage(
        coalesce_narrow_table(postings.join(candidates, "term", "left_semi").distinct())
    )
    term_sets = candidate_postings.groupBy("group").agg(
        bit_xor(xxhash64("term")).alias("terms")
    )
    unique_postings = candidate_postings.join(
        term_sets.groupBy("terms").agg(F.min("group").alias("group")), "group"
    )

    credits = candidates.withColumn("credit", lit(1.0))
    weight = col("credit") * col("precision")
    group_weight = (
        F.sum(_to_decimal(weight)).over(Window.partitionBy("group")).cast("double")
    )
    total_credit = F.sum(_to_decimal(col("share"))).cast("double").alias("credit")
    for _ in range(_CREDIT_STEPS):
        shares = unique_postings.join(credits, "term").withColumn(
            "share", weight / group_weight
        )
        credits = shares.groupBy("term", "precision").agg(total_credit)
    return credits.select("term", "credit")


def select_marker_terms(grouped_df: DataFrame) -> list[str]:
    """Return the marker terms of the positive texts in ``grouped_copies``, highest credit first.

    Credits sum to at most the number of positive texts, which bounds the result size regardless of
    vocabulary size.
    """
    markers = (
        compute_term_credits(grouped_df)
        .filter(F.round("credit", 12) >= MIN_CREDIT)
        .collect()
    )
    return [
        row.term for row in sorted(markers, key=lambda row: (-row.credit, row.term))
    ]


def _filter_candidate_terms(
    positive_postings: DataFrame, negative_texts: DataFrame
) -> DataFrame:
    positive_terms = positive_postings.select("term", lit(1).alias("positive"))
    negative_terms = map_texts(
        negative_texts, _count_terms, "term string, texts bigint"
    )
    n_positive = count("positive")
    n_total = n_positive + coalesce(F.sum("texts"), lit(0))
    by_term = union_by_name(positive_terms, negative_terms).groupBy("term")
    term_stats = by_term.agg(
        (n_positive / (n_total + 1)).alias("precision"),
        ((n_positive >= 2) & (n_positive >= MIN_PRECISION * n_total)).alias("likely"),
    )
    return term_stats.filter("likely").drop("likely")


def _to_decimal(column: Column) -> Column:
    """Cast to decimal so sums are independent of row order and equal cues tie in every run."""
    return column.cast("decimal(28, 20)")


def _term_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems of each length (null where a word is too short)."""
    yield vocabulary
    for length in STEM_LENGTHS:
        stems = pc.utf8_rpad(
            pc.utf8_slice_codeunits(vocabulary, 0, length), length + 1, "*"
        )
        yield pc.if_else(
            pc.greater_equal(pc.utf8_length(vocabulary), length), stems, None
        )


def _iter_term_postings(
    texts: pa.Array, group_ids: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each term form, yield the term dictionary and the distinct (group id, term id) pairs."""
    words = Words.letter_runs(texts)
    text_ids, codes, _ = words.frequencies()
    for forms in _term_forms(words.vocabulary):
        terms = forms.dictionary_encode(null_encoding="encode")
        posting_group_ids, term_ids, _ = arrays.count_pairs(
            group_ids[text_ids], terms.indices.to_numpy()[codes]
        )
        yield terms.dictionary, posting_group_ids, term_ids


def _list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        groups, group_ids = np.unique(chunk["group"].to_numpy(), return_inverse=True)
        for terms, posting_group_ids, term_ids in _iter_term_postings(
            chunk["text"], group_ids
        ):
            yield pa.record_batch(
                {"term": terms.take(term_ids), "group": groups[posting_group_ids]}
            ).drop_null()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        for terms, _, term_ids in _iter_term_postings(
            chunk["text"], np.arange(len(chunk))
        ):
            counts = np.bincount(term_ids, minlength=len(terms))
            yield pa.record_batch({"term": terms, "texts": counts}).drop_null()
