"""Tests for hotspot scoring and spatial imputation, using small graphs and reference SQL."""

import numpy as np
import pytest

from aftergale.operators import adjacency
from aftergale.operators.spatial import (
    impute_from_nearest,
    fill_temperature_gaps,
    score_hotspots,
)
from aftergale.queries import maps
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.inputs import INF, NAN

ADJACENCY_SCHEMA = "shape_id string, neighbour_id string"


def test_hotspot_scores_use_directed_edges(table):
    rates = dict(zip("abcdefghij", [9.0, 9.0, 1.0, 1.0, *[5.0] * 6]))
    rows = [(shape, 2010, rate) for shape, rate in rates.items()]
    rows += [
        *((shape, 2011, 3.0) for shape in "abj"),
        ("a", 2012, 1.0),
        ("b", 2012, 2.0),
    ]
    rows += [("x", 2010, NAN), ("y", 2010, INF), ("a", None, 1.0)]
    edges_df = table(ADJACENCY_SCHEMA, *map(tuple, ["ab", "ax", "cd", "ef", "eg"]))
    scored_df = score_hotspots(
        table("shape_id string, year int, rate double", *rows), edges_df, "rate"
    )
    z_score = float(4 / np.std([*rates.values()]) * np.sqrt(2 * 9 / 8))
    expected = [
        ("a", 2010, 9.0, 2, 9.0, z_score, "hot"),
        ("c", 2010, 1.0, 2, 1.0, -z_score, "cold"),
        ("e", 2010, 5.0, 3, 5.0, 0.0, "neither"),
        ("a", 2011, 3.0, 2, 3.0, None, None),
        ("a", 2012, 1.0, 2, 1.5, None, None),
    ]
    isolated_rows = [
        (*row, 1, row[2], None, None) for row in rows[:-3] if row[0] not in "ace"
    ]
    assert_rows(scored_df, expected + isolated_rows)


def test_imputation_deduplicates_nearest_donors_and_uses_only_observed_values(table):
    # Donor a reaches d by two paths; donor f reaches it by one path of the same length.
    edges_df = table(
        ADJACENCY_SCHEMA, *map(tuple, ["ab", "ac", "db", "cd", "de", "fe", "gd", "yz"])
    )
    observed_rows = [("a", 2010, 1, 10.0), ("f", 2010, 1, 20.0), ("g", 2010, 12, 7.0)]
    donors_df = table("shape_id string, year int, month int, x double", *observed_rows)
    january = {
        "a": (10.0, 0, 1),
        "b": (10.0, 1, 1),
        "c": (10.0, 1, 1),
        "d": (15.0, 2, 2),
    }
    january |= {"e": (20.0, 1, 1), "f": (20.0, 0, 1), "g": (15.0, 3, 2)}
    expected = [(shape, 2010, 1, *imputed) for shape, imputed in january.items()]
    expected += [
        (shape, 2010, 12, 7.0, int(hops), 1)
        for shape, hops in zip("abcdefg", "3221230")
    ]
    assert_rows(impute_from_nearest(donors_df, edges_df, "x"), expected)


def test_gap_fill_keeps_all_months_for_boundary_without_donors(table):
    shapes_df = table("shape_id string, shape_name string", ("a", None))
    monthly_df = table(
        "adm2_merge_key string, year int, month int, mean_temp_c double",
        (None, 2010, 1, 25.0),
    )
    filled_df = fill_temperature_gaps(
        shapes_df, monthly_df, table(ADJACENCY_SCHEMA), range(2010, 2011)
    )
    assert_rows(
        filled_df, [("a", None, 2010, month, None, None, 0) for month in range(1, 13)]
    )


@pytest.fixture(scope="module")
def links(spark, medium_dir):
    return maps.boundary_neighbours(spark, medium_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (maps.death_rate_hotspots, maps.HOTSPOTS_FROM_LINKS_SQL),
        (maps.temperature_gap_fill, maps.GAP_FILL_FROM_LINKS_SQL),
    ],
    ids=["hotspots", "gap fill"],
)
def test_queries_match_reference_sql(spark, medium_dir, monkeypatch, links, query, sql):
    monkeypatch.setattr(adjacency, "boundary_neighbours", lambda boundaries: links)
    assert_matches_sql(query(spark, medium_dir), sql, medium_dir, links=links.toArrow())
