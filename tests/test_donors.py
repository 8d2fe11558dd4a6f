"""Tests for nearest donors: agreement with a reference breadth-first search, and pass count."""

import json
import random
from collections import defaultdict
from unittest.mock import patch

from aftergale.operators import donors
from aftergale.operators.donors import ZoningConfig, nearest_donors
from tests.support.compare import assert_rows

ADJACENCY_SCHEMA = "shape_id string, neighbour_id string"
DONORS_SCHEMA = "shape_id string, year int, month int"


def find_reference_donors(donor_rows: list[tuple], edges: list[tuple]) -> list[tuple]:
    neighbours = defaultdict(set)
    donors_by_month = defaultdict(set)
    month_masks = defaultdict(int)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for shape, year, month in donor_rows:
        donors_by_month[year, month].add(shape)
    for shape in {*neighbours, *(row[0] for row in donor_rows)}:
        for (year, month), candidates in donors_by_month.items():
            hops, frontier, visited = 0, {shape}, {shape}
            while frontier and not frontier & candidates:
                frontier = {
                    dst for src in frontier for dst in neighbours[src]
                } - visited
                hops, visited = hops + 1, visited | frontier
            for donor in frontier & candidates:
                month_masks[year, shape, donor, hops] |= 1 << month
    return [(*key, mask) for key, mask in month_masks.items()]


def test_matches_reference_bfs_with_small_zones_and_hub_node(table):
    rng = random.Random(0)
    shape_ids = [f"s{n}" for n in range(90)]
    edges = [tuple(rng.choices(shape_ids, k=2)) for _ in range(70)]
    edges += [*(("hub", shape) for shape in shape_ids[::3]), *edges[:5]]
    donor_rows = [(shape, 2010, 1) for shape in shape_ids[::3]] + [
        ("unlinked", 2011, 12)
    ]
    donor_rows += [
        (shape, 2010 + n % 2, n)
        for n in range(2, 13)
        for shape in rng.sample(shape_ids, n)
    ]
    result_df = nearest_donors(
        table(DONORS_SCHEMA, *donor_rows),
        table(ADJACENCY_SCHEMA, *edges),
        None,
        ZoningConfig(45, 25),
    )
    assert_rows(result_df, find_reference_donors(donor_rows, edges))


def test_pass_count_scales_with_zones_not_hops(table):
    shape_ids = random.Random(0).sample([f"s{n}" for n in range(4001)], 4001)
    points = (json.dumps({"coordinates": [n, 0]}) for n in range(4001))
    boundaries_df = table("shape_id string, geometry string", *zip(shape_ids, points))
    donors_df = table(
        DONORS_SCHEMA,
        (shape_ids[0], 2010, 1),
        (shape_ids[0], 2011, 1),
        (shape_ids[-1], 2011, 1),
    )
    with patch.object(donors, "_search", wraps=donors._search) as search_spy:
        result_df = nearest_donors(
            donors_df,
            table(ADJACENCY_SCHEMA, *zip(shape_ids, shape_ids[1:])),
            boundaries_df,
        )
    assert search_spy.call_count <= 4
    expected = [
        (2010, shape, shape_ids[0], hops, 2) for hops, shape in enumerate(shape_ids)
    ]
    for path in (shape_ids, shape_ids[::-1]):
        expected += [
            (2011, shape, path[0], hops, 2) for hops, shape in enumerate(path[:2001])
        ]
    assert_rows(result_df, expected)
