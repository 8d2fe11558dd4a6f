"""Lempel-Ziv substring deduplication removes exactly the word n-grams found in earlier documents."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from aftergale.llm import block_index, substrings, words
from aftergale.llm.lempel_ziv import Factor, factorise
from aftergale.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_intact,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows, rows_of
from tests.support.sessions import LARGE_DATA_SETTINGS, settings


def make_overlapping_documents(n_documents: int) -> list[tuple]:
    """Build documents with shuffled ids that mix new words with passages copied from one another."""
    rng, texts = random.Random(0), [random_text(0, 600).split()]
    while len(texts) < n_documents:
        text = []
        for _ in range(rng.randint(1, 6)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            text += source[start : start + rng.choice([5, 12, 13, 14, 30, 400])]
            text += random_text(rng.random(), rng.choice([0, 0, 1, 20])).split()
        texts.append(text)
    texts += [["la", "la", "di"] * repeats for repeats in (3, 5, 200)]
    doc_ids = rng.sample(range(len(texts)), len(texts))
    return [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(text))
        for doc_id, text in zip(doc_ids, texts)
    ]


def assert_equals_brute_force(
    result_rows: list[tuple], input_rows: list[tuple], width: int
) -> None:
    actual = [
        (doc_id, n_words, n_removed, b" ".join(brute_force.words(text)))
        for doc_id, text, n_words, n_removed, _ in result_rows
    ]
    assert_rows(actual, brute_force.remove_repeated_substrings(input_rows, width))


def test_finds_match_across_factor_boundary():
    texts = ["a b c d e f x", "z a b c d e", "d e f"]
    factors = factorise(
        words.Words.split(pa.array(texts)), np.array([0, 0]), min_words=3
    )
    assert list(factors) == [Factor(0, 0, 5, 0, 1), Factor(0, 5, 1, 1, 2)]


@pytest.mark.parametrize(
    ("width", "chunk_bytes"), [(13, 1 << 20), (13, 2000), (2, 2000)]
)
def test_spans_match_brute_force_and_reconstruct_input(
    spark, table, monkeypatch, width, chunk_bytes
):
    monkeypatch.setattr(substrings, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(
        block_index, "text_chunks", partial(words.text_chunks, size=chunk_bytes)
    )
    rows = make_overlapping_documents(120)
    with settings(spark, LARGE_DATA_SETTINGS):
        actual = rows_of(
            remove_repeated_passages(table(DOCUMENTS_SCHEMA, *rows).coalesce(2), width)
        )
    assert_equals_brute_force(actual, rows, width)

    originals = {doc_id: text.split() for doc_id, text in rows}
    for doc_id, text, _, _, spans in actual:
        restored = text.split()
        for start, length, source_id, source_start in (span.values() for span in spans):
            assert source_id < doc_id
            restored[start:start] = originals[source_id][
                source_start : source_start + length
            ]
        assert restored == originals[doc_id]


def test_handles_edge_case_rows_and_block_number_wraparound(table, monkeypatch):
    monkeypatch.setattr(block_index, "_BLOCK_CYCLE", 4)
    rows = [
        *edge_case_documents(),
        (999, f"start {random_text(906, 30_000)[-900:]}"),
        (950, random_text(901, 40)),
    ]
    assert_equals_brute_force(
        rows_of(remove_repeated_passages(table(DOCUMENTS_SCHEMA, *rows))), rows, 13
    )


def test_preserves_whitespace_and_other_columns(table):
    rows = [(1, "b c d"), (2, " A\n\nb  c d\nE\tF "), (3, "b c d"), (4, None)]
    documents_df = with_clashing_columns(table(DOCUMENTS_SCHEMA, *rows), "n_words")
    deduplicated_df = remove_repeated_passages(documents_df, min_words=3)
    expected = [(1, "b c d", 3), (2, " A\n\nE\tF ", 6), (3, "", 3), (4, None, 0)]
    assert_rows(deduplicated_df.select("doc_id", "text", "n_words"), expected)
    assert_clashing_columns_intact(deduplicated_df)
    assert remove_repeated_passages(table(DOCUMENTS_SCHEMA)).isEmpty()


def test_passage_in_every_document_does_not_skew_buckets():
    chunk = pa.record_batch(
        {"doc_id": range(4000), "text": [random_text(1, 13)] * 4000}
    )
    (index,) = block_index._index(13, 20, [chunk])
    bucket_sizes = index["entries"].value_lengths().to_numpy()
    assert bucket_sizes.max() < 1.5 * bucket_sizes.mean()
