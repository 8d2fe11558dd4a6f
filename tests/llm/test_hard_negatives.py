"""Tests for hard negative mining against a brute-force reference, and for score-bound pruning."""

import math
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import expr, lit

from aftergale.errors import InputError
from aftergale.llm import band_search
from aftergale.llm.hard_negatives import (
    MiningSettings,
    _VectorIndex,
    mine_hard_negatives,
)
from aftergale.llm.segment_summaries import (
    unpack_levels,
    find_candidate_pairs,
    summarise_segments,
)
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import assert_rows
from tests.support.sessions import LARGE_DATA_SETTINGS
from tests.support.sessions import settings as session_settings

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
EVERY_TENTH = "vec_id % 10 = 0"


def levels(vectors: np.ndarray, widths=MiningSettings.segment_widths) -> list:
    return list(
        unpack_levels(summarise_segments(vectors, widths), vectors.shape[1], widths)
    )


def brute_force_triplets(rows: list[tuple], rules: MiningSettings) -> list[tuple]:
    valid_vectors = {
        vec_id: ([math.floor(rules.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        if all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor_id in (vec_id for vec_id in valid_vectors if vec_id % 10 == 0):
        anchor_vector, anchor_label = valid_vectors[anchor_id]
        ranked = sorted(
            (
                -sum(x * y for x, y in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (vector, label) in valid_vectors.items()
            if vec_id != anchor_id and len(vector) == len(anchor_vector)
        )
        positives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, same_label in ranked
            if same_label
        ]
        negative_candidates = [
            (vec_id, -negated_score)
            for negated_score, vec_id, same_label in ranked
            if not same_label
        ]
        for positive_id, positive_score in positives[: rules.positives]:
            score_band = range(
                rules.lowest_percent * positive_score,
                rules.highest_percent * positive_score + 1,
            )
            negatives = [
                pair for pair in negative_candidates if 100 * pair[1] in score_band
            ][: rules.negatives]
            for rank, (negative_id, negative_score) in enumerate(negatives, 1):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return triplets


@settings(deadline=None)
@given(st.sampled_from([3, 300, 10**8]), st.integers(0, 70), st.data())
def test_bounds_never_exclude_exact_score(max_magnitude, n_dims, data):
    vectors = data.draw(
        arrays(
            np.int64, (40, n_dims), elements=st.integers(-max_magnitude, max_magnitude)
        )
    )
    scores = np.vecdot(vectors, vectors[::-1])
    pair_mask = np.eye(40, dtype=bool)[::-1]
    rows, _ = find_candidate_pairs(
        levels(vectors), levels(vectors), pair_mask, scores, scores
    )
    assert rows.tolist() == list(range(40))


@pytest.mark.parametrize(
    ("clusters", "spread"), [(40, 9), (1, 0)], ids=["clustered", "equal"]
)
def test_prunes_most_pairs_before_exact_scoring(clusters, spread):
    rng = np.random.default_rng(0)
    centres = rng.integers(-50, 50, (clusters, 64))[rng.integers(clusters, size=8000)]
    vectors = centres + rng.integers(-spread, spread + 1, centres.shape)
    block = band_search.Block(
        np.arange(8000), np.arange(8000) % 2, vectors, levels(vectors)
    )
    wide_band = np.full((80, 1), -(10**9)), np.full((80, 1), 10**9)
    with patch.object(
        band_search, "exact_scores", wraps=band_search.exact_scores
    ) as exact_scores_spy:
        (hits,) = band_search.top_k_in_bands(block[:80], *wide_band, block, False, 5)
    assert len(hits.vec_id) == 80 * 5
    assert (
        sum(len(call.args[1]) for call in exact_scores_spy.call_args_list)
        < 0.05 * 80 * 8000
    )


@pytest.mark.parametrize(
    "rules",
    [
        MiningSettings(),
        MiningSettings(
            2, 3, 50, 120, scale=10, segment_widths=(5, 1), block_components=500
        ),
    ],
    ids=["one tile", "many tiles"],
)
def test_triplets_match_brute_force(table, rules):
    rng = np.random.default_rng(1)
    vectors = [
        *rng.normal(size=(200, 13)).tolist(),
        *[[0.5] * 13] * 100,
        *rng.integers(-1, 2, (60, 3)).astype(float).tolist(),
        *(rng.normal(size=(30, 4)) * 1e6).tolist(),
        *rng.normal(size=(20, 200)).tolist(),
        *[[]] * 20,
        *[None, [None] * 13, [math.nan] * 13, [1.0] * 12 + [-math.inf], [0.0] * 13] * 4,
    ]
    labels = rng.choice([0, 0, 0, 1, 2, None], len(vectors))
    rows = [
        (n - 50, vector, label)
        for n, (vector, label) in enumerate(zip(vectors, labels))
    ]
    rows += [*rows[:40], (None, vectors[0], 1), (1000, vectors[0], 77)]
    discarded_duplicates = [
        (vec_id, [9.0] * 13, 9) for vec_id, _, label in rows[:9] if label is not None
    ]
    embeddings = table(EMBEDDINGS_SCHEMA, *rows, *discarded_duplicates).repartition(3)
    embeddings = with_clashing_columns(
        embeddings, "is_anchor", "rank", "score", "vector"
    )
    expected = brute_force_triplets(rows, rules)
    assert len(expected) > 100
    assert_rows(mine_hard_negatives(embeddings, expr(EVERY_TENTH), rules), expected)


def test_positive_search_skips_most_rows_with_other_labels(spark):
    # A third of the rows share one label; the rest are spread across 200 labels.
    embeddings = spark.range(6000).selectExpr(
        "id AS vec_id",
        "array(id / 6000) AS embedding",
        "if(id % 3 = 0, -1, id DIV 30) AS label",
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        index = _VectorIndex(
            embeddings, expr(EVERY_TENTH), MiningSettings(block_components=100)
        )
        _, rows = index.tiled(index.anchors, same_label=True)
        tiles = rows.groupBy("pool", "anchor_block", "row_block").count().collect()
    tile_sizes = [tile["count"] for tile in tiles]
    fully_replicated_row_count = 6000 * 12
    assert sum(tile_sizes) < fully_replicated_row_count / 4
    assert max(tile_sizes) < 100


def test_score_band_bounds_are_inclusive(table):
    scores = {1: 100, 2: 101, 3: 100, 4: 80, 5: 79}
    rows = [
        (0, [1.0], 0),
        *((n, [float(score)], int(n > 1)) for n, score in scores.items()),
    ]
    triplets = mine_hard_negatives(
        table(EMBEDDINGS_SCHEMA, *rows), expr(EVERY_TENTH), MiningSettings(scale=1)
    )
    assert_rows(triplets, [(0, 1, 1, 3, 100, 100), (0, 1, 2, 4, 100, 80)])


def test_rejects_embeddings_whose_scores_could_overflow(table):
    with pytest.raises(InputError, match="64 bits"):
        mine_hard_negatives(
            table(EMBEDDINGS_SCHEMA, (0, [1e308, -1e308], 0)), lit(True)
        )


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0)], [(1, [1.0], 0), (2, [1.0], 1)]])
def test_returns_empty_when_no_triplets_exist(table, rows):
    assert (
        mine_hard_negatives(
            table(EMBEDDINGS_SCHEMA, *rows), expr(EVERY_TENTH)
        ).collect()
        == []
    )
