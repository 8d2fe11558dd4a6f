"""Tests for DataFrame filtering, unions, ordering, key comparison and profiling."""

import random
from datetime import datetime
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from aftergale.operators.ordering import (
    number_for_chart,
    order_categories,
    rank_summary,
    sort_rows,
    top_k_with_ties,
)
from aftergale.operators.profiling import missing_profile, string_cardinality
from aftergale.operators.sets import common_keys, exclusive_keys
from aftergale.operators.tables import (
    fill_missing,
    filter_missing,
    filter_years,
    union_by_name,
)
from tests.support.compare import assert_rows
from tests.support.inputs import INF, NAN
from tests.support.sessions import LARGE_DATA_SETTINGS, get_physical_plan, settings

IN_RANGE_TIMESTAMPS = ["2006-01-01 00:00:00", "2022-12-31 23:59:59"]
OUT_OF_RANGE_TIMESTAMPS = ["2005-12-31 23:59:59", "2023-01-01 00:00:00"]


@pytest.mark.parametrize(
    ("kind", "convert"), [("string", str), ("timestamp_ntz", datetime.fromisoformat)]
)
def test_year_bounds_are_inclusive(table, kind, convert):
    df = table(
        f"time {kind}",
        (None,),
        *((convert(text),) for text in IN_RANGE_TIMESTAMPS + OUT_OF_RANGE_TIMESTAMPS),
    )
    assert_rows(
        filter_years(df, "time"), [(convert(text),) for text in IN_RANGE_TIMESTAMPS]
    )


def test_nan_counts_as_missing(table):
    df = table("id int, x double", (1, 2.5), (2, NAN), (3, None))
    assert_rows(filter_missing(df, "x").select("id"), [(2,), (3,)])
    assert_rows(fill_missing(df, ["x"]), [(1, 2.5), (2, 0.0), (3, 0.0)])


def test_union_by_name_aligns_columns_and_keeps_duplicates(table):
    left_df = table("a int, b string", (1, "x"))
    right_df = table("b string, c int", ("y", 2))
    assert_rows(
        union_by_name(left_df, left_df, right_df),
        [(1, "x", None), (1, "x", None), (None, "y", 2)],
    )


@pytest.mark.parametrize(
    ("descending", "ids"), [((), [2, 4, 1, 3]), (["x"], [4, 2, 1, 3])]
)
def test_missing_values_sort_last_in_both_directions(table, descending, ids):
    df = table("id int, x double", (1, None), (2, 1.0), (3, NAN), (4, 2.0))
    sorted_df = sort_rows(df, "x", "id", descending=descending)
    assert [row.id for row in sorted_df.collect()] == ids


@pytest.mark.parametrize(
    ("k", "ranks"), [(2, [1, 2, 2]), (4, [1, 2, 2, 4]), (5, [1, 2, 2, 4, 5])]
)
def test_top_k_keeps_ties_and_ranks_missing_last(table, k, ranks):
    df = table("x double", (9.0,), (8.0,), (None,), (8.0,), (7.0,))
    assert sorted(row["rank"] for row in top_k_with_ties(df, "x", k).collect()) == ranks


def test_top_k_compares_values_at_full_precision(table):
    df = table("x double", (1.000000000001,), (1.0,))
    assert_rows(top_k_with_ties(df, "x", 1), [(1.000000000001, 1)], tolerance=0)


@pytest.mark.parametrize("within", [[], ["team"]])
@pytest.mark.parametrize("k", [1, 4, 100, 500])
def test_top_k_and_rank_summary_match_brute_force_ranks(table, within, k):
    rng = random.Random(k)
    values = [*map(float, range(12)), None, NAN, -0.0, INF]
    rows = [(rng.choice(["a", "b", None]), rng.choice(values)) for _ in range(90)]
    keys = [
        (team if within else "", -INF if x is None or x != x else x) for team, x in rows
    ]
    ranks = [
        1 + sum(team == group and x > value for team, x in keys)
        for group, value in keys
    ]
    expected = [(*row, rank) for row, rank in zip(rows, ranks) if rank <= k]
    for rank_fn in (top_k_with_ties, rank_summary):
        assert_rows(
            rank_fn(table("team string, x double", *rows), "x", k, within), expected
        )


@pytest.mark.parametrize(
    ("kind", "low", "high"),
    [
        ("float", 0.1, 0.3),
        ("bigint", 2**62, 2**62 + 1),
        ("decimal(38, 20)", Decimal("1e-20"), Decimal("2e-20")),
        (
            "timestamp_ntz",
            datetime(2020, 3, 8, 2, 30),
            datetime(2020, 3, 8, 2, 30, 0, 1),
        ),
        ("string", "10", "9"),
        ("binary", b"\xfe", b"\xff"),
    ],
)
def test_top_k_threshold_preserves_data_type(table, kind, low, high):
    df = table(f"id int, x {kind}", (1, low), (2, high), (3, high))
    assert_rows(top_k_with_ties(df, "x", 1).drop("x"), [(2, 1), (3, 1)])
    assert top_k_with_ties(df.limit(0), "x").isEmpty()


@pytest.mark.parametrize("within", [[], ["team"]])
def test_top_k_preserves_timestamp_order_across_dst_transition(spark, within):
    # From 01:00 EDT to 01:40 EST in New York, at 20-minute intervals.
    timestamp_expr = "timestamp_seconds(1604206800 + 1200 * id) AS x"
    df = spark.range(6).selectExpr("id", "0 AS team", timestamp_expr)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_rows(
            top_k_with_ties(df, "x", 2, within).select("id", "rank"), [(5, 1), (4, 2)]
        )


def test_large_k_prunes_large_groups_before_shuffle(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "id % 3 = 0 AS team", "id DIV 3 AS x"
    )
    ranked_df = top_k_with_ties(df, "x", 1501, ["team"])
    untied_rows = [(True, 19_999 - n, n + 1) for n in range(1501)]
    tied_rows = [(False, 19_999 - n, 2 * n + 1) for n in range(751)] * 2
    assert "_task" in get_physical_plan(ranked_df)
    assert_rows(ranked_df, untied_rows + tied_rows)


def test_large_k_inlines_only_threshold_in_physical_plan(spark):
    df = spark.range(300_000, numPartitions=6).selectExpr("id DIV 2 AS x")
    ranked_df = top_k_with_ties(df, "x", 99_999)
    plan = get_physical_plan(ranked_df)
    assert ">= 100000" in plan and "149999" not in plan
    assert_rows(
        ranked_df.groupBy(expr("rank = 2 * (149999 - x) + 1")).count(),
        [(True, 100_000)],
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_categories_with_equal_values_tie_regardless_of_row_order(table, partitions):
    orderings = [
        *permutations([0.1, 0.2, 0.3, 0.7, 1e-8]),
        [0.1, 0.2, 0.3, 0.7, 1e-8] * 3,
    ]
    rows = [(name, x) for name, ordering in enumerate(orderings) for x in ordering]
    df = table("name int, x double", *rows).repartition(partitions)
    ordered_rows = order_categories(df, "name", "x").collect()
    assert len({row.x for row in ordered_rows}) == 1
    assert {row.chart_position - row.name for row in ordered_rows} == {1}


def test_top_k_preserves_partitioning_with_many_ties(spark):
    tied_df = spark.range(1_000_000, numPartitions=8).selectExpr(
        "if(id = 5, 9, 3) AS x"
    )
    counts_df = (
        top_k_with_ties(tied_df, "x", 2).groupBy("rank", spark_partition_id()).count()
    )
    assert_rows(
        counts_df.select("rank", "count"), [(1, 1), (2, 124_999), *[(2, 125_000)] * 7]
    )


def test_chart_numbering_is_distributed_across_partitions(spark):
    df = spark.range(10_000).selectExpr("id AS name", "1.5D AS x")
    with settings(spark, LARGE_DATA_SETTINGS):
        numbered_df = number_for_chart(df, "name", "x").filter(
            "chart_position = name + 1"
        )
        row_counts = [
            n for _, n in numbered_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(row_counts) == 10_000
    assert max(row_counts) < 10_000 / 2


def test_categories_are_ordered_by_mean_then_name(table):
    rows = [("b", 1.0), ("b", 3.0), ("a", 2.0), ("c", 0.0), ("d", None), (None, 2.0)]
    ordered_df = order_categories(table("name string, x double", *rows), "name", "x")
    assert_rows(
        ordered_df.drop("x"), [("c", 1), ("a", 2), ("b", 3), (None, 4), ("d", 5)]
    )


def test_key_comparisons_are_null_safe(table):
    left_df = table("name string", ("a",), ("a",), ("b",), (None,))
    right_df = table("name string", ("b",), ("B",), (None,))
    assert_rows(common_keys(left_df, right_df, "name"), [("b",), (None,)])
    assert_rows(
        exclusive_keys(left_df, right_df, "name"),
        [("a", "left_only"), ("B", "right_only")],
    )


def test_profiling_handles_special_characters_in_column_names(table):
    df = table(
        "`Urban / Rural` string, `pop.2020` double", ("NA", NAN), (None, 1.0), ("", 1.0)
    )
    assert_rows(missing_profile(df), [("Urban / Rural", 3, 1), ("pop.2020", 3, 1)])
    assert_rows(string_cardinality(df), [("Urban / Rural", 3)])


def test_string_cardinality_is_empty_without_string_columns(table):
    assert string_cardinality(table("x int", (1,))).isEmpty()
