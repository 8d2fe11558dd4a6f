"""Aggregate daily temperature readings into monthly means, anomalies and coverage metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    dayofyear,
    isnotnull,
    length,
    lit,
    make_date,
    map_from_entries,
    month,
    replace,
    rpad,
    struct,
    try_element_at,
    when,
)

from aftergale.functions.aggregates import mean
from aftergale.functions.columns import explode_range
from aftergale.functions.dates import in_years, parse_date
from aftergale.functions.missing import nan_to_null
from aftergale.functions.slots import coverage_bitmap, longest_gap
from aftergale.operators.joins import join_on_keys
from aftergale.study import STUDY_YEARS, UNIT, UNIT_MONTH_KEYS

SERIES = "id_2"
TEMPERATURE = "mean_temp_c"

_MAX_DAYS_PER_YEAR = 366


def filter_file_years(daily_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Filter readings by source file year, regardless of the reading date."""
    return daily_df.filter(col("file_year").isin(list(years)))


def monthly_mean(
    daily_df: DataFrame,
    keys: Sequence[str] = (SERIES,),
    date_col: str = "date",
    value_col: str = "t2m",
) -> DataFrame:
    """Compute ``reading_count`` and ``mean_temp_c`` per key and month, in batch or streaming mode.

    Missing readings are ignored. Unparseable dates are grouped under a null year and month.
    """
    parsed_df = daily_df.withColumn("_day", parse_date(date_col))
    return parsed_df.groupBy(
        *keys, F.year("_day").alias("year"), month("_day").alias("month")
    ).agg(
        count(nan_to_null(value_col)).alias("reading_count"),
        mean(value_col).alias(TEMPERATURE),
    )


def series_names(daily_df: DataFrame, lookup_year: int) -> DataFrame:
    """Return distinct series IDs and names (as ``adm2_merge_key``) in the ``lookup_year`` file."""
    return (
        filter_file_years(daily_df, [lookup_year])
        .select(SERIES, col("name_2").alias(UNIT))
        .distinct()
    )


def monthly_covariate(
    daily_df: DataFrame,
    years: Sequence[int] = STUDY_YEARS,
    lookup_year: int | None = None,
) -> DataFrame:
    """Compute monthly means per file year and series ID, joined to unit names.

    Names come from the ``lookup_year`` file, which defaults to the earliest of ``years``. An ID
    with multiple names in that file gets one row per name; an unmatched ID gets a null name.
    """
    means = monthly_mean(
        filter_file_years(daily_df, years), ("file_year", SERIES)
    ).drop("reading_count")
    return join_on_keys(
        means, series_names(daily_df, lookup_year or min(years)), [SERIES]
    )


def unit_temperatures(monthly_df: DataFrame) -> DataFrame:
    """Average the monthly means across series IDs and files for each named unit-month."""
    valid_df = monthly_df.dropna(subset=[*UNIT_MONTH_KEYS, TEMPERATURE])
    return valid_df.groupBy(*UNIT_MONTH_KEYS).agg(avg(TEMPERATURE).alias(TEMPERATURE))


def temperature_anomalies(daily_df: DataFrame, years: range = STUDY_YEARS) -> DataFrame:
    """Compute each series' monthly anomalies from its calendar-month normal within ``years``."""
    means = monthly_mean(daily_df.filter(isnotnull(SERIES)))
    # A standalone year predicate would be pushed below the aggregation and reparse every date.
    observed_df = means.filter(when(in_years("year", years), col("reading_count")) > 0)
    return with_anomaly(observed_df.drop("reading_count"), SERIES)


def with_anomaly(monthly_df: DataFrame, unit_col: str) -> DataFrame:
    """Add ``normal_temp_c`` (the unit's calendar-month mean) and ``anomaly_c`` (the deviation)."""
    normal = avg(TEMPERATURE).over(Window.partitionBy(unit_col, "month"))
    return monthly_df.withColumn("normal_temp_c", normal).withColumn(
        "anomaly_c", col(TEMPERATURE) - col("normal_temp_c")
    )


def temperature_coverage(daily_df: DataFrame, years: range = STUDY_YEARS) -> DataFrame:
    """Count observed days and months, and find the longest gap, for each series and year."""
    reading_date = when(isnotnull(nan_to_null("t2m")), parse_date("date"))
    dates_df = daily_df.filter(isnotnull(SERIES)).select(
        SERIES, reading_date.alias("day")
    )
    year = F.year("day")
    bitmaps_df = dates_df.groupBy(
        SERIES, when(in_years(year, years), year).alias("year")
    ).agg(
        coverage_bitmap(dayofyear("day") - 1, _MAX_DAYS_PER_YEAR).alias("days"),
        coverage_bitmap(month("day") - 1, 12).alias("months"),
    )
    map_entry = when(isnotnull("year"), struct("year", struct("days", "months")))
    series_df = bitmaps_df.groupBy(SERIES).agg(
        map_from_entries(collect_list(map_entry)).alias("seen")
    )
    year_grid = series_df.withColumn("year", explode_range(years[0], years[-1]))

    year_coverage = try_element_at("seen", "year")
    days_in_year = dayofyear(make_date("year", lit(12), lit(31)))
    day_bitmap = rpad(coalesce(year_coverage["days"], lit("")), days_in_year, "0")
    month_bitmap = coalesce(year_coverage["months"], lit(""))
    return year_grid.select(
        SERIES,
        "year",
        length(replace(day_bitmap, lit("0"))).alias("days_observed"),
        length(replace(month_bitmap, lit("0"))).alias("months_observed"),
        longest_gap(day_bitmap).alias("longest_gap_days"),
    )


def temperature_name_audit(
    daily_df: DataFrame, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """List each ID-name pair with its file year range and the ID's name count in the first file."""
    name_ranges = (
        filter_file_years(daily_df, years)
        .groupBy(SERIES, "name_2")
        .agg(
            F.min("file_year").alias("first_year"),
            F.max("file_year").alias("last_year"),
        )
    )
    name_counts = (
        series_names(daily_df, min(years))
        .groupBy(SERIES)
        .agg(count("*").alias("lookup_names"))
    )
    return join_on_keys(name_ranges, name_counts, [SERIES]).fillna(0, ["lookup_names"])
