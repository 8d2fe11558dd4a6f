"""Tests that exact sums and means match rational arithmetic bit for bit."""

import math
import random
import sys
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, count

from aftergale.operators.exact_sums import (
    MAX_VALUES,
    exact_mean,
    exact_total,
    mean_from_partial_sums,
    exact_partial_sums,
)
from tests.support.compare import assert_rows, rows_of
from tests.support.inputs import INF, NAN
from tests.support.sessions import settings

VALUES_SCHEMA = "id int, x double"
LARGEST = sys.float_info.max
SMALLEST = math.ulp(0)


def make_edge_case_groups() -> list[list[float]]:
    rng = random.Random(0)
    powers = [2.0**exponent for exponent in range(-1074, 1024)]
    groups = [
        [1e300, 1e-300, -1e300],
        [LARGEST, LARGEST, -LARGEST],
        [SMALLEST] * 3,
        [0.1, -0.1],
        [0.0, -0.0],
        # Rounding ties: sums exactly halfway between two doubles, or off by a tiny epsilon.
        *(
            [sign * base, sign * 2.0**-53, eps]
            for sign, base, eps in _make_rounding_tie_cases()
        ),
        *([x] for power in powers for x in (power, -math.nextafter(power, 0))),
    ]
    for max_exp in (1, 30, 100, 1000):
        for _ in range(150):
            exponents = [
                rng.randint(-max_exp, max_exp) for _ in range(rng.randint(2, 12))
            ]
            groups.append(
                [math.ldexp(rng.uniform(-1, 1), exponent) for exponent in exponents]
            )
    return groups


def _make_rounding_tie_cases() -> list[tuple]:
    bases = 1.0, 1 + 2.0**-52
    return [
        (sign, base, eps)
        for sign in (1, -1)
        for base in bases
        for eps in (0, 1e-200, -1e-200)
    ]


def make_groups_df(table, groups):
    rows = [(group_id, x) for group_id, group in enumerate(groups) for x in group]
    return table(VALUES_SCHEMA, *random.Random(1).sample(rows, len(rows))).repartition(
        5
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sums_and_means_are_correctly_rounded(spark, table, ansi):
    groups = make_edge_case_groups()
    sums = [sum(map(Fraction, group)) for group in groups]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = make_groups_df(table, groups)
        totals, means = (
            rows_of(agg(df, ["id"], "x", "x")) for agg in (exact_total, exact_mean)
        )
    assert sorted(totals) == [*enumerate(map(float, sums))]
    assert sorted(means) == [
        (n, float(sums[n] / len(group))) for n, group in enumerate(groups)
    ]


def test_missing_and_infinite_values(table):
    groups = [[1.0, 2.0, None, NAN], [None], [INF, -LARGEST], [-INF, 1.0], [INF, -INF]]
    groups.append([LARGEST] * 2)
    df = make_groups_df(table, groups)
    totals_df = exact_total(df, ["id"], "x", "total", {"rows": count("*")})
    expected = zip(range(6), map(len, groups), [3.0, 0.0, INF, -INF, NAN, INF])
    assert_rows(totals_df, expected, tolerance=0)
    means_df = exact_mean(df, ["id"], "x", "mean")
    assert_rows(means_df, enumerate([1.5, None, INF, -INF, NAN, LARGEST]), tolerance=0)


def test_empty_input(table):
    assert rows_of(exact_total(table(VALUES_SCHEMA), [], "x", "x")) == [(0.0,)]
    assert rows_of(exact_mean(table(VALUES_SCHEMA), [], "x", "x")) == [(None,)]
    assert exact_mean(table(VALUES_SCHEMA), ["id"], "x", "x").isEmpty()


def test_merged_partial_sums_match_global_mean(table):
    groups = make_edge_case_groups()[-300:]
    all_values = [Fraction(x) for group in groups for x in group]
    mean_df = mean_from_partial_sums(
        exact_partial_sums(make_groups_df(table, groups), ["id"], "x"), [], "mean"
    )
    assert rows_of(mean_df) == [(float(sum(all_values) / len(all_values)),)]


def test_mean_is_exact_at_max_values_and_raises_above_limit(table):
    group = [math.nextafter(2.0**18, 0), 262143.9]
    partial_sums_df = exact_partial_sums(make_groups_df(table, [group]), [], "x")

    def collect_replicated_mean(factor: int):
        scaled_sums = {
            name: col(name) * factor for name in partial_sums_df.drop("_band").columns
        }
        return rows_of(
            mean_from_partial_sums(partial_sums_df.withColumns(scaled_sums), [], "mean")
        )

    assert collect_replicated_mean(MAX_VALUES // 2) == [
        (float(sum(map(Fraction, group)) / 2),)
    ]
    with pytest.raises(Exception, match="too many values"):
        collect_replicated_mean(MAX_VALUES // 2 + 1)
