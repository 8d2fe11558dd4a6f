"""Encode batches of text as token ids, using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats, so texts are split at word boundaries, each distinct piece in a
batch is encoded once, and the ids are reassembled. If splitting would change a tokenizer's output,
the encoder falls back to encoding whole texts.
"""

import os
import re
import string
from array import array
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from aftergale.llm import arrays
from aftergale.llm.words import CHUNK_BYTES

# Storage type of token ids in binary columns.
ID_TYPE = np.dtype("<u4")
# Bytes of text to buffer before deduplicating pieces. Larger values are faster but use more memory.
GATHERED_BYTES = 26 << 20

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_ASCII_LETTER = arrays.byte_lookup_table(string.ascii_letters.encode())
# No whitespace character has a UTF-8 lead byte in the range C3 to E0.
_WORD_START = _ASCII_LETTER | arrays.byte_lookup_table(bytes(range(0xC3, 0xE1)))
_WORD_END_MARKS = ' \n!"#$%&()*+,-.:;=?@'
_WORD_END = arrays.byte_lookup_table(_WORD_END_MARKS.encode())
_VISIBLE = arrays.byte_lookup_table(bytes(range(0x21, 0x7F)))
_PIECES_AT_A_TIME = 4096
# Covers every kind of split point, adjacent to text that tokenizers handle specially.
_PROBE = (
    "It's of the  New York, e.g. in U.S. at 10 a.m.; isn't it?!\nYes: ÉTÉ größer.\n\nSo\nnaïve"
    ' \n x1 слово café, well-known "f(x)=a+b*c" & me@home#1 $5 中文 end. '
)


class EncodedBatch(NamedTuple):
    """Input ``rows`` with their concatenated token ``ids`` and per-row token ``counts``."""

    rows: pa.RecordBatch
    ids: np.ndarray
    counts: np.ndarray


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The contents are serialised with the tasks, so only the driver needs the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_batches(
    tokenizer_json: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[EncodedBatch]:
    """Encode the ``text`` column of a task's batches. Empty tasks skip loading the tokenizer."""
    encoder = None
    for batch in _coalesce_batches(batches):
        encoder = encoder or Encoder(tokenizer_json, end_id)
        yield from encoder.encode(batch)


class Encoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)`` and appends ``end_id``.

    As in the library, a special token that appears literally in the text maps to its special id.
    Padding and truncation are disabled.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._end_id = end_id
        self._spelling = self._letter_spelling()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.cuts_words = not any(map(_is_split_sensitive, added_tokens))
        (probe,) = self.encode(pa.record_batch({"text": [_PROBE]}))
        self.cuts_words &= probe.ids[:-1].tolist() == self._encode_whole(_PROBE)

    def encode(self, batch: pa.RecordBatch) -> Iterator[EncodedBatch]:
        """Encode the ``text`` column, treating nulls as empty, and yield the ids in chunks."""
        content, text_offsets = arrays.get_bytes_and_offsets(
            batch["text"].fill_null("")
        )
        split_points = (
            _find_word_boundaries(content, text_offsets)
            if self.cuts_words
            else text_offsets
        )
        piece_offsets = np.searchsorted(
            split_points, text_offsets.astype(split_points.dtype)
        )
        pieces = arrays.to_binary_array(content, split_points).view(pa.string())
        del split_points
        pieces = pieces.dictionary_encode()
        encoded_pieces = self._encode_pieces(pieces.dictionary)
        for rows in arrays.slice_by_size(np.diff(text_offsets), CHUNK_BYTES):
            row_offsets = piece_offsets[rows.start : rows.stop + 1]
            id_bytes, byte_offsets = arrays.get_bytes_and_offsets(
                encoded_pieces.take(pieces.indices[row_offsets[0] : row_offsets[-1]])
            )
            token_offsets = (
                byte_offsets[row_offsets - row_offsets[0]] // ID_TYPE.itemsize
            )
            ids = np.insert(id_bytes.view(ID_TYPE), token_offsets[1:], self._end_id)
            yield EncodedBatch(batch[rows], ids, np.diff(token_offsets) + 1)

    def _letter_spelling(self) -> list[str]:
        """Map Latin letters and a word's leading space to their model input form, by code point."""

        def preprocess(text: str) -> str:
            normalizer = self._tokenizer.normalizer
            pre_tokenizer = self._tokenizer.pre_tokenizer
            text = text if normalizer is None else normalizer.normalize_str(text)
            if pre_tokenizer is None:
                return text
            return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))

        char_map = [preprocess(chr(code_point)) for code_point in range(0x100)]
        char_map[ord(" ")] = preprocess(" a").removesuffix(preprocess("a"))
        return char_map

    def _encode_pieces(self, pieces: pa.Array) -> pa.BinaryArray:
        """Encode each piece. Latin words need no splitting, so they take a fast path to the model."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        fast_path_mask = np.array(
            pc.match_substring_regex(pieces, f"^ ?[{_LATIN_LETTERS}]+$")
        )
        fast_path_mask &= self.cuts_words
        ids, offsets = array("I"), array("q", [0])
        for start in range(0, len(pieces), _PIECES_AT_A_TIME):
            chunk = slice(start, start + _PIECES_AT_A_TIME)
            for piece, use_fast_path in zip(
                np.array(pieces[chunk]), fast_path_mask[chunk].tolist()
            ):
                if use_fast_path:
                    ids.fromlist(
                        [token.id for token in tokenize(piece.translate(char_map))]
                    )
                else:
                    ids.fromlist(self._encode_whole(piece))
                offsets.append(len(ids))
        return arrays.to_binary_array(np.array(ids, ID_TYPE), np.array(offsets))

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []

    def flush() -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        return combined

    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= GATHERED_BYTES:
            yield flush()
    if buffer:
        yield flush()


def _is_split_sensitive(token: AddedToken) -> bool:
    has_boundary = re.search(rf"^\w|[{re.escape(_WORD_END_MARKS)}]", token.content)
    return bool(has_boundary or token.lstrip or token.rstrip)


def _find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where splitting does not change a word-based tokenizer's output."""
    is_boundary = np.zeros(len(content) + 1, dtype=bool)
    is_boundary[text_offsets] = True
    for start in range(2, len(content), CHUNK_BYTES):
        candidates = start + np.flatnonzero(
            content[:-1][start : start + CHUNK_BYTES] < ord("A")
        )
        positions = candidates[_WORD_END[content[candidates]]]
        prev_byte = content[positions - 1]
        delimiter = content[positions]
        next_byte = content[positions + 1]
        # Accented Latin letters take two bytes and share a lead byte with two arithmetic symbols.
        is_accented = (content[positions - 2] == 0xC3) & ~np.isin(
            prev_byte, list("×÷".encode())
        )
        is_word_end = _ASCII_LETTER[prev_byte] | is_accented
        is_word_start = _WORD_START[next_byte]
        is_boundary[
            positions[is_word_end | (delimiter == ord(" ")) & is_word_start]
        ] = True
        is_boundary[
            positions[(delimiter == ord("\n")) & _VISIBLE[prev_byte] & is_word_start]
            + 1
        ] = True
    # Convert in chunks: there are too many boundaries to hold in memory as 64-bit integers.
    starts = range(0, len(is_boundary), CHUNK_BYTES)
    boundary_chunks = (
        start + np.flatnonzero(is_boundary[start : start + CHUNK_BYTES])
        for start in starts
    )
    return np.concatenate([chunk.astype(np.int32) for chunk in boundary_chunks])
