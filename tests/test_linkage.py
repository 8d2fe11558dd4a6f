"""Tests for alias chains, connected components and fuzzy matching against brute-force results."""

import random
from itertools import pairwise, product
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import collect_list

from aftergale.operators import graph
from aftergale.operators.graph import connected_components, resolve_alias_chains
from aftergale.operators.similarity import candidate_pairs, similar_pairs
from aftergale.queries.linkage import BOUNDARY_NAME_GAPS_SQL, alias_suggestions
from tests.support.brute_force import components, edit_distance
from tests.support.compare import assert_rows, rows_of, run_sql
from tests.support.sessions import LARGE_DATA_SETTINGS, settings


def test_alias_resolution_handles_long_chains_cycles_and_self_loops(table):
    chain_edges = list(pairwise(f"name {n}" for n in range(71)))
    cycle_edges = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "a"), ("tail", "a")]
    self_loop_edges = [("self", "self"), ("to self", "self")]
    assert_rows(
        resolve_alias_chains(
            table(
                "from_name string, to_name string",
                *chain_edges,
                *cycle_edges,
                *self_loop_edges,
            )
        ),
        [
            *((f"name {n}", "name 70", 70 - n) for n in range(70)),
            *((name, None, None) for name, _ in cycle_edges),
            ("self", "self", 0),
            ("to self", "self", 1),
        ],
    )


@pytest.mark.parametrize(
    "session", [{}, LARGE_DATA_SETTINGS], ids=["few tasks", "many tasks"]
)
def test_connected_components_handles_paths_stars_and_isolated_nodes(
    spark, table, monkeypatch, session
):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", 10)
    rng = random.Random(3)
    path_edges = pairwise(rng.sample([f"path {n}" for n in range(400)], 400))
    star_edges = [("hub", f"spoke {n}") for n in range(300)]
    random_edges = [
        (f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(150)
    ]
    edges = [
        *path_edges,
        *star_edges,
        *star_edges[:5],
        *random_edges,
        ("loner", "loner"),
        ("", "nul\0a"),
        ("x", "nul\0b"),
    ]
    with settings(spark, session):
        membership = connected_components(table("src string, dst string", *edges))
        groups = membership.groupBy("leader").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in groups) == sorted(
        map(sorted, components(edges))
    )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_similar_pairs_matches_brute_force_across_string_lengths(table, max_distance):
    rng = random.Random(max_distance)
    alphabet = "abñ\U0001f300"

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    lengths = [0, 1, 2, 5, 12, *range(99, 104), 150]
    base_strings = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    left, right = (
        {apply_random_edits(base) for base in base_strings * 6} for _ in range(2)
    )
    expected = [
        (a, b, distance)
        for a, b in product(left, right)
        if abs(len(a) - len(b)) <= max_distance
        and (distance := edit_distance(a, b)) <= max_distance
    ]
    input_dfs = (
        table("text string", *((text,) for text in side)) for side in (left, right)
    )
    assert_rows(similar_pairs(*input_dfs, max_distance), expected)


def test_shared_affixes_and_repeated_characters_do_not_inflate_candidate_pairs(table):
    rng = random.Random(0)
    prefix = "Autonomous Municipality of the Greater Province " * 2
    suffix = " (Not a Province)"
    left, right = (
        [
            (prefix + "".join(rng.choices(ascii_lowercase, k=9)) + suffix,)
            for _ in range(500)
        ]
        for _ in range(2)
    )
    input_dfs = table("text string", *left, ("a" * 100,)), table(
        "text string", *right, ("a" * 99,)
    )
    assert 1 <= candidate_pairs(*input_dfs, max_distance=2).count() < 10


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_alias_suggestions(spark, request, tables):
    folder = request.getfixturevalue(tables)
    unmatched_rows = rows_of(run_sql(BOUNDARY_NAME_GAPS_SQL, folder))
    side_by_name = {
        name: side for stage, name, side in unmatched_rows if stage == "after_aliases"
    }
    sources, targets = (
        {name for name, side in side_by_name.items() if side == selected_side} - {None}
        for selected_side in ("outcome_only", "boundary_only")
    )
    expected = [
        (a, b, distance)
        for a, b in product(sources, targets)
        if (distance := edit_distance(a.strip(" ").lower(), b.strip(" ").lower())) <= 2
    ]
    assert expected
    assert_rows(alias_suggestions(spark, folder), expected)
