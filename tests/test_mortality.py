"""Test mortality rates and seasonal statistics against hand-calculated values for one year."""

from itertools import permutations

import pytest

from aftergale.operators import mortality
from aftergale.operators.maps import rate_map_table
from aftergale.operators.panels import stratified_collapse
from aftergale.queries.mortality import yearly_region_standings
from aftergale.sources.schemas import TABLES
from tests.support.compare import assert_rows
from tests.support.inputs import INF, report, write_tables


@pytest.fixture(scope="module")
def deaths(table):
    return table(
        TABLES["death_counts"],
        report("Alder", 2010, 6, 10, 1000.0, "Male"),
        report("Alder", 2010, 7, 20, 1000.0, "Male"),
        report("Alder", 2010, 7, 10, 1000.0),
        report("Alder", 2010, 7, 20, 2000.0),
        report("Alder", 2010, 8, None, 3000.0),
    )


@pytest.mark.parametrize(
    ("population_agg", "july_women"), [("mean", 1500.0), ("sum", 3000.0)]
)
def test_collapse_propagates_nulls_per_column(deaths, population_agg, july_women):
    female_df = deaths.filter("sex = 'Female'")
    aggregated_df = stratified_collapse(
        female_df, ["month"], population_agg=population_agg
    )
    assert_rows(aggregated_df, [(7, 30, july_women), (8, None, 3000.0)])


def test_yearly_rates_use_july_population(deaths):
    assert_rows(mortality.crude_rate(deaths, ["year"]), [(2010, 60, 4000.0, 15.0)])
    assert_rows(mortality.annual_summary(deaths), [(2010, 60, 15.0, 4000.0, 15.0)])


def test_yearly_rates_with_missing_reference_month(deaths):
    assert mortality.crude_rate(deaths, ["year"], ref_month=1).isEmpty()
    for on_zero, rate in [("null", None), ("ieee", INF)]:
        summary = mortality.annual_summary(deaths, ref_month=1, on_zero=on_zero)
        assert_rows(summary, [(2010, 60, 15.0, 0.0, rate)])


def test_region_ranking_breaks_ties_by_name(spark, tmp_path):
    populations_by_region = {
        f"R{n:03}": order
        for n, order in enumerate(permutations([0.1, 0.2, 0.3, 0.7, 1e-8]))
    }
    rows = [
        ("A", region, *report("A", 2010, 7, 1, population)[2:])
        for region, populations in populations_by_region.items()
        for population in populations
    ]
    ranked_df = yearly_region_standings(
        spark, write_tables(tmp_path, death_counts=rows)
    )
    assert [row.region for row in ranked_df.collect()] == [*populations_by_region]


def test_reference_month_rate_counts_only_july_deaths(deaths):
    assert_rows(
        mortality.reference_month_rate(deaths, ["sex"]),
        [("Female", 30, 3000.0, 10.0), ("Male", 20, 1000.0, 20.0)],
    )


def test_seasonal_statistics_are_computed_over_individual_rows(deaths):
    assert_rows(
        mortality.seasonal_profile(deaths),
        [
            (6, 1, 10.0, 10.0, None, 10),
            (7, 3, 50 / 3, 20.0, (100 / 3) ** 0.5, 50),
            (8, 0, None, None, None, 0),
        ],
    )


@pytest.mark.parametrize(
    ("values", "median"),
    [([1, 2], 1.5), ([1, 1, 9, 9], 5.0), ([1, 4, 4, 9], 4.0), ([None, -1, 3, 7], 3.0)],
)
def test_median_is_exact(table, values, median):
    counts = table("month int, deaths bigint", *((1, value) for value in values))
    assert mortality.seasonal_profile(counts).first().median_deaths == median


def test_mean_of_rates_is_unweighted(deaths):
    assert_rows(mortality.mean_of_rates(deaths, ["region"]), [("North", 12.5)])


@pytest.mark.parametrize(("on_zero", "rate"), [("null", 10.0), ("ieee", INF)])
def test_mean_of_rates_with_zero_population_stratum(table, on_zero, rate):
    rows = [
        report("A", 2010, 1, *measures)
        for measures in [(10, 1000.0), (1, 0.0), (0, 0.0)]
    ]
    rates = mortality.mean_of_rates(
        table(TABLES["death_counts"], *rows), [], on_zero=on_zero
    )
    assert_rows(rates, [(rate,)])


@pytest.mark.parametrize(("limits", "fill"), [((0, 9), None), ((0, 15), 15.0)])
def test_rate_outside_colour_scale_has_null_fill(table, deaths, limits, fill):
    boundaries = table(
        TABLES["boundaries"], ("S2", "Alder", "{}"), ("S1", "Alder", "{}")
    )
    map_df = rate_map_table(
        boundaries, deaths.withColumnRenamed("adm2", "adm2_merge_key"), limits
    )
    assert_rows(map_df, [("S1", "Alder", 2010, 15.0, fill, "{}")])
