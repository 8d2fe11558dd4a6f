"""Test polygon distances, and check neighbour search against an all-pairs comparison."""

import json
from itertools import permutations
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from aftergale.functions.outlines import gap_between, outline_of
from aftergale.operators import adjacency
from aftergale.operators.adjacency import boundary_neighbours
from aftergale.queries import maps
from tests.support.compare import assert_rows, rows_of
from tests.support.sessions import LARGE_DATA_SETTINGS, settings

SHAPES_SCHEMA = "shape_id string, geometry string"


def make_box_ring(west, south, east, north) -> list:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_polygon(*rings) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def make_multipolygon(*rings) -> str:
    return json.dumps(
        {"type": "MultiPolygon", "coordinates": [[ring] for ring in rings]}
    )


def make_circle(centre_x: float, num_points: int = 2000) -> str:
    angles = np.arange(num_points + 1) % num_points * 2 * np.pi / num_points
    return make_polygon(
        np.column_stack([centre_x + np.cos(angles), np.sin(angles)]).tolist()
    )


@pytest.mark.parametrize(
    ("first", "second", "gap"),
    [
        (
            make_polygon(make_box_ring(0, 0, 1, 1)),
            make_polygon(make_box_ring(4, 5, 6, 6)),
            5,
        ),
        (
            make_polygon(make_box_ring(0, 0, 1, 1)),
            make_polygon(make_box_ring(1, 1, 2, 2)),
            0,
        ),
        (
            make_polygon(make_box_ring(0, 4, 9, 5)),
            make_polygon(make_box_ring(4, 0, 5, 9)),
            0,
        ),
        (
            make_polygon(make_box_ring(0, 0, 9, 9)),
            make_polygon(make_box_ring(4, 4, 5, 5)),
            0,
        ),
        (
            make_polygon(make_box_ring(0, 0, 9, 9), make_box_ring(2, 1, 8, 8)),
            make_polygon(make_box_ring(4, 4, 5, 5)),
            2,
        ),
        (
            make_multipolygon(make_box_ring(0, 0, 9, 9), make_box_ring(2, 1, 8, 8)),
            make_multipolygon(make_box_ring(20, 0, 21, 1), make_box_ring(4, 4, 5, 5)),
            0,
        ),
        (
            make_polygon([[0, 0], [2, 0], [0, 2], [0, 0]]),
            make_polygon([[2, 2]] * 4),
            2**0.5,
        ),
        (make_circle(0), make_circle(2.5), 0.5),
    ],
    ids=[
        "corners",
        "touching",
        "crossing",
        "inside",
        "in a hole",
        "two parts",
        "a point",
        "long",
    ],
)
def test_distance_between_polygons(first, second, gap):
    for pair in permutations(map(outline_of, (first, second))):
        assert gap_between(*pair) == pytest.approx(gap, abs=1e-12)


def test_handles_islands_ties_duplicates_and_invalid_geometries(spark, table):
    invalid_geometries = [
        None,
        "{",
        "[]",
        make_polygon(),
        make_polygon(make_box_ring(0, 0, 1, 1)[:-1]),
        make_polygon([["0", "0"]] * 4),
    ]
    shapes = {
        "west": make_polygon(make_box_ring(0, 0, 1, 1)),
        "twin": make_polygon(make_box_ring(0, 0, 1, 1)),
        "east": make_polygon(make_box_ring(1, 0, 300, 1)),
        "rock": make_polygon(make_box_ring(0.999, 3, 1.001, 3.001)),
        "remote": make_polygon(make_box_ring(5000, 0, 5001, 1)),
        **{f"invalid {i}": geometry for i, geometry in enumerate(invalid_geometries)},
    }
    adjacent_ids = ("west", "twin", "east")
    expected = [(*pair, 0.0) for pair in permutations(adjacent_ids, 2)]
    expected += [
        *(("rock", shape_id, 2.0) for shape_id in adjacent_ids),
        ("remote", "east", 4700.0),
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_rows(
            boundary_neighbours(table(SHAPES_SCHEMA, *shapes.items())), expected
        )
    assert boundary_neighbours(table(SHAPES_SCHEMA, ("sole", shapes["west"]))).isEmpty()
    assert boundary_neighbours(table(SHAPES_SCHEMA)).isEmpty()


def test_distant_outlier_does_not_inflate_candidate_pairs(table):
    rng = np.random.default_rng(0)
    corners = (
        np.argwhere(np.ones((30, 30))) / 10 + rng.uniform(0, 0.05, (900, 2)) + [120, 10]
    )
    corners = np.vstack([corners, [0, 0]])
    shapes = [
        (str(n), make_polygon(make_box_ring(x, y, x + 0.01, y + 0.01)))
        for n, (x, y) in enumerate(corners)
    ]
    with patch.object(
        adjacency, "_sharing_a_cell", wraps=adjacency._sharing_a_cell
    ) as grid_join_spy:
        neighbours_df = boundary_neighbours(table(SHAPES_SCHEMA, *shapes))
    candidate_count = sum(
        adjacency._sharing_a_cell(*call.args).count()
        for call in grid_join_spy.call_args_list
    )
    assert candidate_count < 50 * len(shapes)
    distances = np.linalg.norm(
        (abs(corners[:, None] - corners) - 0.01).clip(min=0), axis=2
    )
    np.fill_diagonal(distances, np.inf)
    expected = [
        (str(n), str(row.argmin()), float(row.min())) for n, row in enumerate(distances)
    ]
    assert_rows(neighbours_df, expected)


def test_grid_join_matches_brute_force_neighbours(spark, medium_dir):
    shapes = rows_of(
        pq.read_table(f"{medium_dir}/boundaries.parquet").drop_columns("shape_name")
    )
    outlines = {
        shape_id: outline
        for shape_id, geojson in shapes
        if (outline := outline_of(geojson)) is not None
    }
    expected = []
    for shape_id, source_outline in outlines.items():
        distances = {
            other_id: gap_between(source_outline, outlines[other_id])
            for other_id in outlines.keys() - {shape_id}
        }
        expected += [
            (shape_id, *candidate)
            for candidate in distances.items()
            if candidate[1] <= min(distances.values()) + 1e-9
        ]
    assert_rows(maps.boundary_neighbours(spark, medium_dir), expected)
