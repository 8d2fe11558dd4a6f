"""Encoding deduplicated text pieces produces the same token ids as encoding whole texts."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from aftergale.llm import tokens
from aftergale.llm.queries import FILE_TOKENIZER, PACKING_TOKENIZER
from aftergale.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpora import random_text

FRAGMENTS = [
    *[" ", " ", "  ", "\n", "\n", "\r\n", "\t", " ", "\x85", " ", "\x00"],
    *[
        "the",
        "The",
        "a",
        "s",
        "ll",
        "É",
        "ñ",
        "ß",
        "×",
        "́",
        "İ",
        "ΟΣ",
        "слово",
        "字",
        "\U0001f300",
    ],
    *[
        *".,!?:'-\"$&(@",
        "'s",
        "'re",
        "7",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "|>",
    ],
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6
)


@cache
def loaded(name: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(read_tokenizer(name), end_id=2), Tokenizer.from_str(
        read_tokenizer(name)
    )


def assert_encodes_like(encoder: Encoder, tokenizer: Tokenizer, texts: list) -> None:
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    chunks = encoder.encode(pa.record_batch({"text": pa.array(texts, pa.string())}))
    actual = [
        token_ids
        for _, ids, counts in chunks
        for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ]
    assert [token_ids.tolist() for token_ids in actual] == expected


@pytest.mark.parametrize("name", [FILE_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, max_examples=500)
@given(texts=TEXTS)
def test_splitting_at_word_boundaries_preserves_token_ids(name, texts):
    encoder, tokenizer = loaded(name)
    assert encoder.cuts_words
    assert_encodes_like(encoder, tokenizer, texts)


def test_chunk_boundaries_do_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CHUNK_BYTES", 7)
    assert_encodes_like(
        *loaded(FILE_TOKENIZER),
        [random_text(1, 50), "", None, "été, ici", random_text(2, 50)]
    )


def test_falls_back_to_whole_texts_when_splitting_would_change_token_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer(FILE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str(), end_id=2)
    assert not encoder.cuts_words
    assert_encodes_like(encoder, tokenizer, ["One, two.\nThree", None, ""])
