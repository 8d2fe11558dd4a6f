"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, timestamp_seconds

from aftergale.functions.aggregates import distinct_count, mean, strict_aggregate, total
from aftergale.functions.columns import membership_flag
from aftergale.functions.dates import (
    month_index,
    month_label,
    month_start,
    parse_date,
    parse_strict_timestamp,
    parse_timestamp,
    utc_time,
)
from aftergale.functions.geometry import bounding_box_centre, count_points
from aftergale.functions.rates import rate_per
from aftergale.functions.slots import coverage_bitmap, find_gaps, longest_gap
from aftergale.functions.text import (
    parse_number,
    recode_values,
    strip_prefix,
    format_thousands,
)
from aftergale.functions.wind import classify_bands, convert_units
from aftergale.study import CATEGORIES
from tests.support.compare import assert_rows
from tests.support.inputs import INF, NAN
from tests.support.sessions import settings

BELOW, STORM, TYPHOON = CATEGORIES


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, table):
    """Assert that an expression of the column ``x`` maps each input to its expected output."""

    def assert_mapping(data_type, expression, cases):
        input_df = table(f"x {data_type}", *((value,) for value in cases))
        assert_rows(input_df.select("x", expression), cases.items(), ordered=True)

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_mapping


def test_converts_wind_speed_to_knots(check):
    check(
        "double",
        convert_units("x"),
        {17.49: 33.9977616, -1.0: -1.94384, NAN: None, None: None},
    )


def test_band_lower_bounds_are_inclusive(check):
    cases = {
        33.999: BELOW,
        34.0: STORM,
        63.999: STORM,
        64.0: TYPHOON,
        NAN: BELOW,
        None: BELOW,
    }
    check("double", classify_bands("x"), cases)


def test_bands_accept_custom_breaks_and_labels(check):
    bands = classify_bands("x", (0, 10, 20), ("frost", "cool", "mild", "warm"))
    check("int", bands, {-1: "frost", 0: "cool", 19: "mild", 20: "warm"})


@pytest.mark.parametrize("breaks", [(64, 34), (34,)])
def test_bands_reject_invalid_breaks(spark, breaks):
    with pytest.raises(ValueError, match="rising breaks"):
        classify_bands("x", breaks)


def test_parse_date_requires_valid_date_in_exact_format(check):
    invalid = [
        "2011-02-29",
        "2010-7-1",
        " 2010-07-01",
        "2010-07-01\n",
        "2010-07-01 06:00:00",
        "",
    ]
    check(
        "string",
        parse_date("x"),
        {"2012-02-29": date(2012, 2, 29), **dict.fromkeys(invalid)},
    )


def test_parse_timestamp_accepts_common_formats(check):
    valid = {
        "2010-07-01": datetime(2010, 7, 1),
        "2010/7/1 6:15": datetime(2010, 7, 1, 6, 15),
        "2010-07-01T06:15:30": datetime(2010, 7, 1, 6, 15, 30),
        "2010-07-01 06:15:30 UTC": datetime(2010, 7, 1, 6, 15, 30),
        "2010-07-01T06:15:30.999999Z": datetime(2010, 7, 1, 6, 15, 30, 999_999),
        "2010-07-01T06:15:30+08:00": datetime(2010, 6, 30, 22, 15, 30),
        "2010-12-31 23:45-0030": datetime(2011, 1, 1, 0, 15),
    }
    invalid = [
        "2010-07-01 24:00",
        "2010-06-31",
        "2010-07",
        "06:15",
        "2010-07-01T06:15+25",
        "",
        None,
    ]
    check("string", parse_timestamp("x"), {**valid, **dict.fromkeys(invalid)})


def test_parse_strict_timestamp_accepts_only_two_formats(check):
    valid = dict.fromkeys(
        ["2010-07-01 06:00:00", "2010-07-01T06:00:00Z"], datetime(2010, 7, 1, 6)
    )
    invalid = [
        "2010-07-01T06:00:00",
        "2010-07-01 24:00:00",
        "2010-06-31 06:00:00",
        "2010-07-01",
    ]
    check("string", parse_strict_timestamp("x"), {**valid, **dict.fromkeys(invalid)})


def test_utc_conversion_ignores_session_time_zone(spark, table):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        timestamps_df = table("seconds bigint", (1_293_839_999,)).select(
            timestamp_seconds("seconds").alias("x")
        )
        utc_df = timestamps_df.select(utc_time(timestamps_df.schema["x"]))
        assert_rows(utc_df, [(datetime(2010, 12, 31, 23, 59, 59),)])


def test_month_arithmetic_crosses_year_boundaries(check):
    shifted_month = month_start(month_index(lit(2010), lit(12)) + col("x"))
    check(
        "int",
        shifted_month,
        {0: date(2010, 12, 1), 1: date(2011, 1, 1), -12: date(2009, 12, 1)},
    )


def test_month_labels(check):
    check(
        "int",
        month_label("x"),
        {1: "Jan", 9: "Sep", 12: "Dec", 0: None, 99: None, None: None},
    )


def test_formats_thousands_separators(check):
    cases = {
        0: "0",
        12345: "12,345",
        -1000: "-1,000",
        2**53 + 1: "9,007,199,254,740,993",
    }
    check("bigint", format_thousands("x"), {**cases, None: None})


def test_strip_prefix_removes_literal_prefix_once(check):
    cases = {
        "PH01": "01",
        "PHPH01": "PH01",
        "ph01": "ph01",
        " PH01": " PH01",
        None: None,
    }
    check("string", strip_prefix("x"), cases)
    check("string", strip_prefix("x", "a."), {"a.b": "b", "axb": "axb"})


def test_recoding_applies_once(check):
    check(
        "string",
        recode_values("x", {"a": "b", "b": "c"}),
        {"a": "b", "z": "z", None: None},
    )
    check("string", recode_values("x", {}), {"a": "a"})


def test_membership_flag_is_zero_for_null(check):
    check("string", membership_flag("x", ["a"]), {"a": 1, "b": 0, None: 0})


def test_parse_number_accepts_only_decimal_literals(check):
    invalid = ["NaN", "Inf", "1d", "0x10", "1,5", "e3", ".", "1 "]
    cases = {
        "+1.5e2": 150.0,
        "-.5": -0.5,
        "7.": 7.0,
        "007": 7.0,
        **dict.fromkeys(invalid),
    }
    check("string", parse_number("x"), cases)


def test_rates_with_zero_or_missing_population(check):
    check(
        "double", rate_per(lit(5), "x"), {500.0: 10.0, 0.0: None, NAN: None, None: None}
    )
    check(
        "int",
        rate_per("x", lit(0), on_zero="ieee"),
        {1: INF, -1: -INF, 0: NAN, None: None},
    )


def test_geometry_functions_ignore_bbox_field(check):
    geometry = '{"bbox": [9, 9, 9, 9], "coordinates": [[[0, -2, 5], [ 4 , 1e0, 5], [0, -2, 5]]]}'
    check(
        "string", count_points("x"), {geometry: 3, '{"coordinates": []}': 0, None: None}
    )
    check("string", array(*bounding_box_centre("x").values()), {geometry: [2.0, -0.5]})


def test_aggregate_null_and_nan_semantics(table):
    rows = [("full", 1.0), ("full", 3.0), ("part", 1.0), ("part", NAN), ("none", None)]
    grouped = table("key string, x double", *rows).groupBy("key")
    assert_rows(
        grouped.agg(
            total("x"), mean("x"), strict_aggregate(F.sum, "x"), distinct_count("x")
        ),
        [
            ("full", 4.0, 2.0, 4.0, 2),
            ("part", 1.0, 1.0, None, 2),
            ("none", 0.0, None, None, 1),
        ],
    )


@pytest.mark.parametrize(
    ("slots", "expected_gaps", "longest"),
    [
        ([None], [(0, 130)], 130),
        (range(130), [], 0),
        ([1, 1, 61, 62, 63, 124, 129, None], [(0, 1), (2, 59), (64, 60), (125, 4)], 60),
    ],
)
def test_finds_gaps_in_coverage_bitmap(table, slots, expected_gaps, longest):
    coverage_df = table("x int", *((slot,) for slot in slots)).agg(
        coverage_bitmap("x", 130).alias("covered")
    )
    gaps, max_length = coverage_df.select(
        find_gaps("covered"), longest_gap("covered")
    ).first()
    assert ([tuple(gap) for gap in gaps], max_length) == (expected_gaps, longest)
