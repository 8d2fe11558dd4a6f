"""Run-based packing matches sequential best-fit decreasing and preserves every token."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aftergale.errors import InputError
from aftergale.llm.best_fit import best_fit_decreasing
from aftergale.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from aftergale.llm.queries import PACKING_TOKENIZER
from aftergale.llm.tokens import ID_TYPE, read_tokenizer
from aftergale.storage.scratch import stage
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_intact,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import sessions
from tests.support.compare import assert_rows, rows_of

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    """Apply best-fit decreasing one item at a time and return the sorted bin loads."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in bin_loads if load + length <= capacity]
        if feasible_loads:
            bin_loads[bin_loads.index(max(feasible_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


@settings(deadline=None, max_examples=300)
@given(st.sampled_from([1, 7, 16, 100]), st.data())
def test_run_based_packing_matches_sequential_packing(capacity, data):
    histogram = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 12)))
    bin_loads = Counter()
    for run in best_fit_decreasing(histogram, capacity):
        for bin_id in range(run.first_bin, run.first_bin + run.items // run.per_bin):
            assert bin_loads[bin_id] == run.filled
            bin_loads[bin_id] += run.per_bin * run.length
    assert sorted(bin_loads) == list(range(len(bin_loads)))
    assert sorted(bin_loads.values()) == pack_sequentially(
        list(Counter(histogram).elements()), capacity
    )


def test_plan_stays_small_for_trillions_of_items():
    counts = np.random.default_rng(0).integers(10**10, size=2048).tolist()
    plan = list(best_fit_decreasing(dict(enumerate(counts, start=1)), 2048))
    assert sum(run.items for run in plan) == sum(counts)
    assert len(plan) < 20_000


def test_split_pack_and_assemble_preserve_all_tokens(spark, table):
    capacity = 64
    boundary_rows = [(100, "a " * 63), (101, "a " * 64), (102, "a " * 127)]
    rows = [
        *((n, random_text(n, n)) for n in range(60)),
        *boundary_rows,
        *edge_case_documents(),
    ]
    documents_df = with_clashing_columns(table(DOCUMENTS_SCHEMA, *rows), "piece")
    pieces_df = stage(
        split_into_pieces(documents_df, read_tokenizer(PACKING_TOKENIZER), 0, capacity)
    )

    tokenizer, expected = Tokenizer.from_str(read_tokenizer(PACKING_TOKENIZER)), []
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, 0], ID_TYPE)
        parts = enumerate(np.split(ids, range(capacity, len(ids), capacity)))
        expected += [
            (doc_id, n, n * capacity, len(part), part.tobytes()) for n, part in parts
        ]
    with sessions.settings(spark, sessions.LARGE_DATA_SETTINGS):
        packed_df = pack_pieces(pieces_df, capacity)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)

    sequences = defaultdict(bytes)
    for sequence_id, offset, ids in sorted(
        rows_of(packed_df.select("sequence_id", "offset", "token_ids"))
    ):
        assert len(sequences[sequence_id]) == offset * ID_TYPE.itemsize
        sequences[sequence_id] += ids
    sizes = sorted(len(ids) // ID_TYPE.itemsize for ids in sequences.values())
    assert sizes == pack_sequentially([piece[3] for piece in expected], capacity)
    assert_rows(
        assemble_sequences(packed_df).select("sequence_id", "token_ids"),
        sequences.items(),
    )


def test_breaks_ties_by_id_and_preserves_other_columns(table):
    pieces_df = table(PIECES_SCHEMA, (3, 0, 4), (1, 0, 4), (None, None, 4), (2, 0, 6))
    packed_df = pack_pieces(with_clashing_columns(pieces_df, "offset"), capacity=10)
    expected = [(2, 0, 0), (None, 0, 6), (1, 1, 0), (3, 1, 4)]
    assert_rows(packed_df.select("doc_id", "sequence_id", "offset"), expected)
    assert_clashing_columns_intact(packed_df, "length")


def test_accepts_empty_input_and_rejects_invalid_lengths(table):
    assert pack_pieces(
        split_into_pieces(table(DOCUMENTS_SCHEMA), read_tokenizer(PACKING_TOKENIZER), 0)
    ).isEmpty()
    with pytest.raises(InputError, match="3 pieces"):
        pack_pieces(
            table(PIECES_SCHEMA, (1, 0, 11), (2, 0, None), (3, 0, 0), (4, 0, 10)),
            capacity=10,
        )
