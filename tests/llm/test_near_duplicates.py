"""Near-duplicate grouping matches a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from aftergale.llm.group_links import find_connected_components, spanning_links
from aftergale.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from aftergale.llm.odd_sketch import MinHasher
from aftergale.llm.prefix_filter import find_candidate_tiles, build_candidate_lookup
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_intact,
    edge_case_documents,
    random_text,
    vocabulary,
    with_clashing_columns,
)
from tests.support.compare import assert_rows, rows_of
from tests.support.sessions import LARGE_DATA_SETTINGS, settings

TILED_SETS_SCHEMA = "group long, node long, tile long, leader long, in_core boolean, shingles array<long>"


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_clusters() -> list[tuple]:
    """Build a large cluster spanning the threshold, an edit chain, exact duplicates and boundary cases."""
    rng = random.Random(0)
    texts = [
        apply_random_edits(random_text(1, 100), rng.randint(0, 3), rng)
        for _ in range(90)
    ]
    texts.append(random_text(2, 100))
    for _ in range(15):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        random_text(3, 4 + 100),
        random_text(3, 4 + 75),
        random_text(4, 4 + 100),
        random_text(4, 4 + 74),
    ]
    texts += [
        "One two",
        "one\nTWO",
        "one two three",
        "É a",
        "é a",
        *[random_text(5, 30)] * 40,
    ]
    return list(zip(rng.sample(range(len(texts)), len(texts)), texts))


def templated_pages(count: int) -> list[str]:
    """Build pages that share 400 of their 490 words, giving a Jaccard similarity of 0.69."""
    template = random_text(0, 400)
    words = vocabulary(0)
    return [f"{template} {random_text(seed + 1, 90, words)}" for seed in range(count)]


@pytest.mark.parametrize("similarity", [0.5, 0.75, 0.9, 0.99])
def test_odd_sketches_estimate_high_similarities_accurately(similarity):
    hasher, trials, union_size = MinHasher(), 400, 200
    n_exclusive = round(union_size * (1 - similarity) / 2)
    shingles = np.random.default_rng(0).integers(
        1 << 64, size=(trials, union_size), dtype=np.uint64
    )
    sizes = np.full(trials, union_size - n_exclusive)
    sides = shingles[:, n_exclusive:], shingles[:, :-n_exclusive]
    samples = [hasher.samples(side.ravel(), sizes) for side in sides]
    estimates = hasher.estimate(*map(hasher.sketches, samples))
    assert abs(estimates.mean() - similarity) < 0.01
    expected_std = (similarity - hasher.lowest_estimate(similarity)) / hasher.margin
    assert estimates.std() < 1.15 * expected_std
    band_collision_rate = np.equal(*map(hasher.band_keys, samples)).mean()
    assert abs(band_collision_rate - similarity**hasher.band_samples) < 0.02


def test_sketches_reject_pairs_far_below_threshold():
    similarity_settings = SimilaritySettings()
    texts = pa.array([random_text(1, 200), random_text(1, 160), random_text(1, 80)])
    is_candidate = similarity_settings.test_sketches(
        pa.RecordBatch.from_struct_array(similarity_settings.sign(texts))
    )
    assert is_candidate(0, np.array([1, 2])).tolist() == [True, False]


def test_fully_connected_group_needs_one_predicate_call():
    calls = []

    def is_linked(node, candidates):
        calls.append(node)
        return np.ones(len(candidates), dtype=bool)

    assert len(list(spanning_links(np.arange(1000), is_linked))) == 999
    assert calls == [0]


def test_connected_components_preserve_links_across_tiles(spark):
    def make_adjacency_predicate(members):
        component_ids = members["node"].to_numpy() // 10
        node_ids = members["node"].to_numpy()
        return (
            lambda i, candidates: abs(
                (node_ids + component_ids)[candidates] - (node_ids + component_ids)[i]
            )
            == 1
        )

    nodes_df = spark.range(200).toDF("node")
    members_df = nodes_df.selectExpr("node", "7L AS group", "1 / 20 AS share")
    leader_by_node = dict(
        rows_of(
            find_connected_components(members_df, nodes_df, make_adjacency_predicate)
        )
    )
    assert sorted(leader_by_node) == list(range(200))
    assert len({(node // 10, leader) for node, leader in leader_by_node.items()}) == 20
    assert len(set(leader_by_node.values())) == 20


@pytest.mark.parametrize("tile_documents", [2048, 12], ids=["one tile", "many tiles"])
def test_groups_match_brute_force(spark, table, tile_documents):
    rows = make_near_duplicate_clusters() + edge_case_documents()
    documents_df = with_clashing_columns(table(DOCUMENTS_SCHEMA, *rows), "kept")
    with settings(spark, LARGE_DATA_SETTINGS):
        actual = rows_of(
            group_near_duplicates(
                documents_df, SimilaritySettings(tile_documents=tile_documents)
            )
        )
    assert_rows(actual, brute_force.near_duplicate_groups(rows))


@pytest.mark.parametrize("least", [Fraction(1, 2), Fraction(3, 4), Fraction(1)])
def test_prefix_filter_has_no_false_negatives(table, least):
    rng = np.random.default_rng(0)
    membership = rng.random((300, 14)) < np.linspace(0.1, 1, 14)
    sizes = membership.sum(axis=1)
    overlap = membership.astype(int) @ membership.T
    is_similar = (
        overlap * least.denominator
        >= (sizes + sizes[:, None] - overlap) * least.numerator
    )
    pairs = np.argwhere(is_similar & ~np.eye(300, dtype=bool)).tolist()
    get_candidates = build_candidate_lookup(np.nonzero(membership)[1], sizes, least)
    candidates = [set(get_candidates(i).tolist()) for i in range(300)]
    assert pairs and all(j in candidates[i] for i, j in pairs)

    rows = [
        (7, n, n // 2, n, False, np.flatnonzero(mask).tolist())
        for n, mask in enumerate(membership)
    ]
    candidate_tiles = set(
        rows_of(find_candidate_tiles(table(TILED_SETS_SCHEMA, *rows), least))
    )
    assert all((7, i, j // 2) in candidate_tiles for i, j in pairs)


def test_only_near_duplicates_are_candidates_among_templated_pages(table):
    pages = templated_pages(2000)
    pages += [
        apply_random_edits(page, 3, random.Random(n))
        for n, page in enumerate(pages[:20])
    ]
    similarity_settings, duplicate_pairs = SimilaritySettings(), {
        *((n, n + 2000) for n in range(20))
    }
    duplicate_pairs |= {pair[::-1] for pair in duplicate_pairs}
    shingles, sizes = similarity_settings.shingle_sets(pa.array(pages))
    get_candidates = build_candidate_lookup(
        np.unique(shingles, return_inverse=True)[1], sizes, Fraction(3, 4)
    )
    candidate_pairs = {
        (i, j) for i in range(len(pages)) for j in get_candidates(i).tolist()
    }
    assert {(i, j) for i, j in candidate_pairs if i != j} == duplicate_pairs

    shingle_sets = similarity_settings.shingle_lists(pa.array(pages)).to_pylist()
    tiled_df = table(
        TILED_SETS_SCHEMA,
        *((7, n, n // 100, n, False, hashes) for n, hashes in enumerate(shingle_sets)),
    )
    expected = [(7, i, j // 100) for i, j in duplicate_pairs]
    assert_rows(find_candidate_tiles(tiled_df, similarity_settings.threshold), expected)


def test_templated_page_groups_match_brute_force(table):
    rng, pages = random.Random(0), templated_pages(200)
    pages += [
        apply_random_edits(rng.choice(pages), rng.randint(1, 20), rng)
        for _ in range(60)
    ]
    pages += [
        f"{random_text(0, 400)} {random_text(size + 500, size)}"
        for size in (43, 60, 72, 73, 89)
    ]
    rows = list(zip(rng.sample(range(len(pages)), len(pages)), pages))
    actual = group_near_duplicates(
        table(DOCUMENTS_SCHEMA, *rows), SimilaritySettings(tile_documents=25)
    )
    assert_rows(actual, brute_force.near_duplicate_groups(rows))


def test_deduplication_keeps_exactly_one_row_per_group(table):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    expected = [
        (2, text),
        (None, other_text),
        (7, None),
        (7, None),
        (8, " "),
        (2, random_text(3, 100)),
    ]
    rows = [
        *expected,
        (2, text),
        (5, text),
        (None, text),
        (9, f"{text} more"),
        (None, other_text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(table(DOCUMENTS_SCHEMA, *rows))
    )
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert_clashing_columns_intact(deduplicated_df)


def test_empty_input_returns_no_groups(table):
    assert group_near_duplicates(table(DOCUMENTS_SCHEMA)).isEmpty()
