"""Token ids round-trip through directly addressable codes (DACs) and token files."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aftergale.llm import tokens
from aftergale.llm.direct_codes import SegmentReader, encode_segment
from aftergale.llm.queries import FILE_TOKENIZER
from aftergale.llm.token_files import TokenFiles
from aftergale.llm.tokens import ID_TYPE, read_tokenizer
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import sessions
from tests.support.compare import assert_rows, rows_of


def make_skewed_integers(count: int, bits: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.integers(1 << bits, size=count) >> rng.integers(bits, size=count)


class CountingFile:
    def __init__(self, content: bytes):
        self.content, self.bytes_read = content, 0

    def read_at(self, size: int, offset: int) -> bytes:
        self.bytes_read += size
        return self.content[offset : offset + size]


@settings(deadline=None)
@given(
    st.sampled_from([0, 1, 7, 505, 511, 512, 513, 1024, 3000]),
    st.integers(1, 32),
    st.data(),
)
def test_any_segment_range_round_trips(count, bits, data):
    values = make_skewed_integers(count, bits)
    segment = SegmentReader(
        pa.BufferReader(b"other" + encode_segment(values)), offset=5
    )
    start, end = sorted(data.draw(st.integers(0, count)) for _ in range(2))
    assert segment.read(0, len(segment)).tolist() == values.tolist()
    assert segment.read(start, end - start).tolist() == values[start:end].tolist()


def test_skewed_values_compress_and_random_access_reads_few_bytes():
    values = make_skewed_integers(200_000, 16)
    file = CountingFile(encode_segment(values))
    assert len(file.content) < 0.75 * 2 * len(values)
    position = int(np.flatnonzero(values > 40_000)[-1])
    assert SegmentReader(file)[position] == values[position]
    assert file.bytes_read < 200


def test_rejects_corrupt_segments_and_out_of_range_positions():
    content = encode_segment(make_skewed_integers(1000, 16))
    with pytest.raises(ValueError, match="no segment"):
        SegmentReader(pa.BufferReader(content), offset=1)
    with pytest.raises(OSError, match="cut off"):
        SegmentReader(pa.BufferReader(content[:-1])).read(0, 1000)
    with pytest.raises(IndexError):
        SegmentReader(pa.BufferReader(content))[1000]


def test_documents_and_slices_round_trip_in_id_order(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(tokens, "CHUNK_BYTES", 500)
    rows = [
        *((n, random_text(n, 30)) for n in reversed(range(60))),
        *edge_case_documents(),
    ]
    files = TokenFiles(spark, str(tmp_path / "a folder"))
    with sessions.settings(spark, sessions.LARGE_DATA_SETTINGS):
        documents_df = with_clashing_columns(
            table(DOCUMENTS_SCHEMA, *rows), "start", "file"
        )
        files.write(documents_df, read_tokenizer(FILE_TOKENIZER), end_id=2)
    # Simulate an orphaned partial file left by a lost executor.
    Path(tmp_path, "a folder", "ids", "part-0000000-stray.dac").write_bytes(b"DAC")

    tokenizer = Tokenizer.from_str(read_tokenizer(FILE_TOKENIZER))
    expected = [
        (doc_id, np.array([*tokenizer.encode(text or "").ids, 2], ID_TYPE).tobytes())
        for doc_id, text in rows
    ]
    stored_rows = rows_of(files.read_documents().orderBy("start"))
    assert_rows([(doc_id, ids) for doc_id, _, _, ids in stored_rows], expected)
    doc_ids, starts, counts, _ = zip(*stored_rows)
    assert doc_ids == (None, None, *sorted(doc_ids[2:]))
    assert list(starts) == [0, *np.cumsum(counts)[:-1]]
    assert files.index.select("file", "segment").distinct().count() > 16

    slice_requests = [(5, 3, 4), (5, 0, 1), (5, 9999, 2), (77, 0, 1), (None, 0, 1)]
    slices_df = files.read_slices(
        table("doc_id bigint, offset int, length int", *slice_requests)
    )
    token_bytes = dict(expected)[5]
    assert_rows(
        slices_df.select("token_ids"),
        [(token_bytes[12:28],), (token_bytes[:4],), (b"",)],
    )


def test_write_accepts_empty_input_and_rejects_existing_output(spark, table, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(table(DOCUMENTS_SCHEMA), read_tokenizer(FILE_TOKENIZER), end_id=2)
    assert files.read_documents().isEmpty()
    with pytest.raises(FileExistsError):
        files.write(table(DOCUMENTS_SCHEMA), read_tokenizer(FILE_TOKENIZER), end_id=2)
