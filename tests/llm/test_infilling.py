"""Tests that fill-in-the-middle examples match a slicing reference and round-trip to the input."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aftergale.llm.fenwick import BLOCK_BYTES, TextBlockIndex, FenwickTree
from aftergale.llm.infilling import InfillingSettings, fill_in_middle, restore_text
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_intact,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows
from tests.support.sessions import get_physical_plan

UNIT_PATTERNS = {"code_point": r".", "word": r"\S+\s*|\s+", "line": r"[^\n]*\n|[^\n]+"}


def split_units(text: str | None, unit: str) -> list[str]:
    return re.findall(UNIT_PATTERNS[unit], text or "", re.DOTALL | re.ASCII)


def reference_infill(
    doc_id: int | None, text: str | None, rules: InfillingSettings
) -> tuple:
    units, text = split_units(text, rules.unit), text or ""
    digest = sha256(
        f"{rules.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    has_sentinel = any(sentinel in text for sentinel in rules.marks)
    if not text or has_sentinel or hash_values[2] % 100 >= rules.rearranged_percent:
        return doc_id, text, len(units), "plain", None, None
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    parts = dict(zip("psm", map(str.__add__, rules.marks, (prefix, suffix, middle))))
    form = "spm" if hash_values[3] % 100 < rules.suffix_first_percent else "psm"
    return (
        doc_id,
        "".join(map(parts.get, form)),
        len(units),
        form,
        len(prefix),
        len(middle),
    )


@pytest.mark.parametrize("size", [1, 2, 3, 7, 8, 9, 100])
def test_fenwick_tree_matches_prefix_sums(size):
    counts = np.random.default_rng(size).integers(0, 3, (size, 2)) + np.eye(
        size, 2, dtype=int
    )
    prefix_sums = np.vstack([[0, 0], counts.cumsum(axis=0)])
    tree = FenwickTree(counts)
    assert (tree.totals_before(np.arange(size + 1)) == prefix_sums).all()
    blocks, totals_before = tree.descend(0, np.arange(prefix_sums[-1, 0]))
    assert (blocks == np.repeat(np.arange(size), counts[:, 0])).all()
    assert (totals_before == prefix_sums[blocks]).all()


RUNS = st.builds(
    str.__mul__, st.sampled_from("a é\n字\U0001f300"), st.integers(0, BLOCK_BYTES)
)
TEXTS = st.lists(
    st.none() | st.lists(RUNS, max_size=6).map("".join), min_size=1, max_size=5
)


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(UNIT_PATTERNS)), st.data())
def test_block_index_finds_every_unit_boundary(texts, unit, data):
    units_per_text = [split_units(text, unit) for text in texts]
    split_points = [data.draw(st.integers(0, len(units))) for units in units_per_text]
    index = TextBlockIndex(pa.array(["skipped", *texts])[1:], unit)
    prefixes = [
        "".join(units[:count]) for units, count in zip(units_per_text, split_points)
    ]
    offsets = index.after(np.array(split_points))
    assert index.unit_counts.tolist() == [len(units) for units in units_per_text]
    assert offsets.code_points.tolist() == [len(prefix) for prefix in prefixes]
    assert offsets.bytes.tolist() == [len(prefix.encode()) for prefix in prefixes]


@pytest.mark.parametrize(
    "rules",
    [
        InfillingSettings(),
        InfillingSettings(
            "word", seed=7, rearranged_percent=100, suffix_first_percent=50
        ),
        InfillingSettings(
            "line", prefix_mark="[pre]", suffix_mark="[suf]", middle_mark="[mid]"
        ),
    ],
    ids=lambda rules: rules.unit,
)
def test_examples_match_reference_and_round_trip(table, rules):
    # Synthetic texts that contain a sentinel, or a partial sentinel next to any split point.
    adversarial_texts = [
        "a <M> b",
        "<P",
        "S>",
        "<<S<M<P",
        "M>P>S>",
        "字\n\U0001f300\n\né\n",
        "[mid]",
    ]
    rows = [
        *edge_case_documents(),
        *enumerate(adversarial_texts * 20),
        (1000, random_text(1, 700_000)),
    ]
    documents = with_clashing_columns(
        table(DOCUMENTS_SCHEMA, *rows), "form", "cuts", "digest"
    )
    examples = fill_in_middle(documents.repartition(3), rules)
    added_columns = "n_units", "form", "prefix_chars", "middle_chars"
    assert_rows(
        examples.select("doc_id", "text", *added_columns),
        [reference_infill(*row, rules) for row in rows],
    )
    restored = examples.select("doc_id", restore_text(rules=rules))
    assert_rows(restored, [(doc_id, text or "") for doc_id, text in rows])
    assert_clashing_columns_intact(examples)


def test_plan_has_one_python_eval_and_no_shuffle(table):
    plan = get_physical_plan(
        fill_in_middle(table(DOCUMENTS_SCHEMA, (1, "text"))).select("*", restore_text())
    )
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize("mark", ["", "<S>", "S", ">>", "<P><", "|x|"])
def test_rejects_ambiguous_sentinels(mark):
    with pytest.raises(ValueError, match="overlap"):
        InfillingSettings(prefix_mark=mark)


def test_handles_empty_input(table):
    assert fill_in_middle(table(DOCUMENTS_SCHEMA)).collect() == []
