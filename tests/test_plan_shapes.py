"""Test physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from aftergale.operators.naming import clean_outcome
from aftergale.plans.context import Study
from aftergale.queries import (
    excess,
    exposure,
    maps,
    mortality,
    panels,
    records,
    temperature,
)
from tests.support.sessions import LARGE_DATA_SETTINGS, get_physical_plan, settings


def get_shuffle_keys(df) -> list[str]:
    return re.findall(r"Arguments: hashpartitioning\((.*)", get_physical_plan(df))


@pytest.mark.parametrize(
    "query",
    [
        excess.event_time_profile,
        excess.exposure_definition_sensitivity,
        excess.storm_excess_deaths,
        exposure.calendar_exposure_lags,
        panels.lag_basis_comparison,
        temperature.temperature_coverage,
    ],
)
def test_grid_and_offset_queries_avoid_cross_joins_and_python_udfs(
    spark, small_dir, query
):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = get_physical_plan(query(spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|InPandas", plan)


def test_year_filter_is_pushed_down_and_columns_are_pruned(spark, small_dir):
    plan = get_physical_plan(records.study_period_wind_records(spark, small_dir))
    assert "GreaterThanOrEqual(date_time_max_wind,2006-01-01" in plan
    assert "received_at" not in plan


def test_name_resolution_prunes_geometry_and_avoids_shuffles(spark, small_dir):
    study = Study(spark, small_dir)
    assert "geometry" not in get_physical_plan(study.exposure())
    assert not get_shuffle_keys(study.exposure())
    assert not get_shuffle_keys(clean_outcome(study.deaths, study.gazetteer))


def test_seasonal_comparisons_reuse_the_panel_partitioning(spark, small_dir):
    panel = panels.unit_month_panel(spark, small_dir)
    assert len(get_shuffle_keys(excess.excess_deaths(spark, small_dir))) == len(
        get_shuffle_keys(panel)
    )


def test_geometry_is_never_a_shuffle_key(spark, small_dir):
    with settings(spark, LARGE_DATA_SETTINGS):
        keys = get_shuffle_keys(maps.wide_scale_rate_map(spark, small_dir))
    assert keys
    assert not any("geometry" in key for key in keys)


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(mortality.top_units_by_year(spark, small_dir))
    assert re.search(r"rank\(.*, 10, Partial", plan)


def test_top_n_threshold_is_pushed_down_to_scan(spark, small_dir):
    plan = get_physical_plan(mortality.largest_death_reports(spark, small_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(deaths,\d+\)", plan)
    assert not re.search("Exchange|Join|Window|stage-", plan)


def test_exact_means_use_map_side_aggregation(spark, small_dir):
    plan = get_physical_plan(mortality.top_regions(spark, small_dir))
    assert re.search(r"partial_sum\(cast\(_scaled", plan)
    assert not re.search("Python|InArrow|decimal|stage-", plan)


def test_grid_for_few_units_spans_many_partitions(spark, medium_dir):
    grid = exposure.calendar_exposure_lags(spark, medium_dir)
    assert grid.select(spark_partition_id()).distinct().count() > 4
