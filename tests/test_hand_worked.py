"""Tests for analysis queries on small synthetic inputs with hand-computed expected results."""

from datetime import date

import pytest

from aftergale.queries import excess, exposure, mortality
from aftergale.study import CATEGORIES
from tests.support.compare import assert_rows
from tests.support.inputs import area_code_row, report, wind, write_tables

ALDER_INPUTS = {
    "boundaries": [("S", "Alder", None)],
    "area_codes": [area_code_row("1", "Alder")],
}
# Wind speeds in m/s classified as a tropical storm (38.9 knots) and a typhoon (77.8 knots).
STORM, TYPHOON = 20.0, 40.0


@pytest.fixture(scope="module")
def two_summers(tmp_path_factory):
    """Write a storm-free 2010, a typhoon and a weaker storm in July 2011, and a storm in August."""
    deaths_by_year = {2010: (10, 20, 30), 2011: (50, 46, 55)}
    return write_tables(
        tmp_path_factory.mktemp("summers"),
        death_counts=[
            report("PH1", year, month, count, population=1000.0 * (year - 2009))
            for year, counts in deaths_by_year.items()
            for month, count in enumerate(counts, start=7)
        ],
        storm_winds=[
            wind("weak", "S", "2011-07-01", STORM),
            wind("strong", "S", "2011-07-20", TYPHOON),
            wind("late", "S", "2011-08-05", STORM),
        ],
        **ALDER_INPUTS,
    )


def test_each_month_is_attributed_to_one_storm(spark, two_summers):
    # The population doubles, so expected deaths are 20, 40 and 60.
    expected = [("strong", 1, 50, 20.0, 30.0), ("late", 2, 101, 100.0, 1.0)]
    assert_rows(excess.storm_excess_deaths(spark, two_summers), expected)


def test_event_time_profile_compares_deaths_to_baseline(spark, two_summers):
    # The 2011 baseline is two thirds of each calendar month's total deaths (60, 66 and 85).
    july = (50, 40.0)
    august = (46, 44.0)
    september = (55, 170 / 3)
    expected = [
        (category, offset, 1, deaths, baseline, deaths / baseline)
        for category, first_offset in ((CATEGORIES[2], 0), (CATEGORIES[1], -1))
        for offset, (deaths, baseline) in enumerate(
            (july, august, september), start=first_offset
        )
    ]
    assert_rows(excess.event_time_profile(spark, two_summers), expected)


def test_rate_ratio_for_each_exposure_definition(spark, two_summers):
    # The population doubles, so the ratio is exposed deaths divided by twice the 2010 deaths.
    july = (1, 50, 50 / 20)
    to_august = (2, 96, 96 / 60)
    to_september = (3, 151, 151 / 120)
    by_lag = {
        34: (to_august, to_september, to_september, to_september),
        64: (july, to_august, to_september, to_september),
    }
    expected = [
        (knots, lag, *row) for knots in by_lag for lag, row in enumerate(by_lag[knots])
    ]
    assert_rows(excess.exposure_definition_sensitivity(spark, two_summers), expected)


def test_episodes_merge_exposures_at_most_three_months_apart(spark, tmp_path):
    speeds = {
        "2010-11-30": STORM,
        "2011-02-01": TYPHOON,
        "2011-04-01": 5.0,
        "2011-06-01": STORM,
    }
    winds = [wind("T", "S", day, speed) for day, speed in speeds.items()]
    assert_rows(
        exposure.exposure_episodes(
            spark, write_tables(tmp_path, storm_winds=winds * 2, **ALDER_INPUTS)
        ),
        [
            ("Alder", date(2010, 11, 1), date(2011, 2, 1), 2, 77.7536),
            ("Alder", date(2011, 6, 1), date(2011, 6, 1), 1, 38.8768),
        ],
    )


def test_rates_are_standardised_by_pooled_stratum_weights(spark, tmp_path):
    reports = [
        report("A", 2010, 7, 10, 1000.0, "Female"),
        report("A", 2010, 7, 30, 1000.0, "Male"),
        report("A", 2010, 8, 10, 5000.0, "Male"),
        report("B", 2010, 7, 4, 2000.0, "Female"),
        report("B", 2010, 8, 9, 2000.0, "Male"),
    ]
    # The July female-to-male ratio is 3:1, and B's male stratum has no July population.
    expected = [("A", 2010, 2, (3 * 10 + 40) / 4), ("B", 2010, 1, 2.0)]
    input_dir = write_tables(tmp_path, death_counts=reports)
    assert_rows(mortality.standardised_unit_rates(spark, input_dir), expected)
