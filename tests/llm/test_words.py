"""Test the executor-side tokenization helpers against plain Python."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from aftergale.llm.words import WORD_PATTERN, Words

TEXTS = st.lists(
    st.none() | st.text(" \t\n\v\f\r\x1c\x85 abÉß—.1字", max_size=30), max_size=8
)


def listed(words: Words) -> list[list[str]]:
    tokens = words.vocabulary.take(words.codes).to_pylist()
    return [tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_split_and_letter_runs_match_regex(texts):
    sliced = pa.array(["not this", *texts], pa.string())[1:]
    assert listed(Words.split(sliced)) == [
        re.findall(WORD_PATTERN, text or "") for text in texts
    ]
    expected_runs = [re.findall(r"[^\W\d_]+", (text or "").lower()) for text in texts]
    assert listed(Words.letter_runs(sliced)) == expected_runs


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=20), max_size=8), st.booleans())
def test_fingerprints_map_one_to_one_to_ngrams(texts, keep_short):
    ngrams = [
        tuple(words[start : start + 3])
        for words in map(str.split, texts)
        for start in range(max(len(words) - 2, keep_short and bool(words)))
    ]
    fingerprints, counts = Words.split(pa.array(texts, pa.string())).windows(
        3, keep_short
    )
    assert counts.sum() == len(fingerprints) == len(ngrams)
    assert (
        len(set(zip(fingerprints, ngrams)))
        == len(set(fingerprints))
        == len(set(ngrams))
    )
