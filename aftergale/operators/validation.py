"""Data quality checks for raw death reports: invalid values, duplicates, gaps and late arrivals."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    month,
    struct,
    try_divide,
    when,
    year,
)

from aftergale.functions.aggregates import distinct_count, total
from aftergale.functions.columns import explode_literals
from aftergale.functions.dates import (
    in_years,
    is_month,
    month_index,
    month_indexes,
    month_start,
)
from aftergale.functions.missing import is_finite_positive, nan_to_null
from aftergale.functions.slots import coverage_bitmap, find_gaps
from aftergale.operators.sizing import spread
from aftergale.study import CODE_PREFIX, REPORT_KEYS, STUDY_YEARS

# Lags, in months after the month of death, at which completeness is measured (as of month end).
REPORTING_HORIZONS = (1, 2, 3, 6, 12, 24)

_VALID_CODE_PATTERN = rf"\A{CODE_PREFIX}[0-9]{{9}}\z"
# Partitioning by this subset of the report key co-locates a report's rows so they compress well.
_OFFICE_MONTH = ("adm2", "office_id", "year", "month")


def _value_checks(years: range) -> dict[str, Column]:
    """Return the predicates that valid values must satisfy, keyed by failure reason."""
    return {
        "bad_year": in_years("year", years),
        "bad_month": is_month(),
        "bad_deaths": col("deaths") >= 0,
        "bad_population": is_finite_positive("population"),
    }


def filter_valid_deaths(deaths: DataFrame, years: range = STUDY_YEARS) -> DataFrame:
    """Keep rows whose year, month, death count and population are valid for rates and models."""
    return deaths.filter(reduce(operator.and_, _value_checks(years).values()))


def flag_invalid_rows(deaths: DataFrame, years: range = STUDY_YEARS) -> DataFrame:
    """Add a ``reason`` column naming the first failed check, or null if all checks pass."""
    checks = {
        "bad_code": col("adm2").rlike(_VALID_CODE_PATTERN),
        **_value_checks(years),
    }
    failure_reasons = [
        when(is_valid, None).otherwise(reason) for reason, is_valid in checks.items()
    ]
    return deaths.withColumns(
        {"population": nan_to_null("population"), "reason": coalesce(*failure_reasons)}
    )


def find_duplicate_cells(deaths: DataFrame) -> DataFrame:
    """Find duplicate report keys. A ``version_count`` of 1 means the duplicates' values match."""
    report_count = count("*").over(Window.partitionBy(*REPORT_KEYS))
    counted_df = spread(deaths, *_OFFICE_MONTH).withColumn("_reports", report_count)
    duplicates = counted_df.filter(col("_reports") > 1)
    return duplicates.groupBy(*REPORT_KEYS).agg(
        count("*").alias("row_count"),
        distinct_count("deaths", nan_to_null("population")).alias("version_count"),
        F.min("deaths").alias("min_deaths"),
        F.max("deaths").alias("max_deaths"),
    )


def _latest_report() -> Column:
    """Build an aggregate that picks the latest report, with ties broken by deaths, then population.

    Higher values take precedence and nulls sort lowest. The ordering is total, so merging partial
    results is order-independent and idempotent.
    """
    return F.max(
        struct("received_at", "deaths", nan_to_null("population").alias("population"))
    )


def latest_reports(reports: DataFrame, cell: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Deduplicate on the ``cell`` key columns, keeping the latest report for each key."""
    latest_df = reports.groupBy(*cell).agg(_latest_report().alias("winner"))
    return latest_df.select(
        *cell, "winner.deaths", "winner.population", "winner.received_at"
    )


def duplicate_inflation(deaths: DataFrame) -> DataFrame:
    """Compare death totals before and after deduplication for each region and year."""
    reports = spread(deaths, *_OFFICE_MONTH)
    totals_by_key = reports.groupBy(*REPORT_KEYS, "region").agg(
        total("deaths").alias("reported"), _latest_report()["deaths"].alias("current")
    )
    return totals_by_key.groupBy("region", "year").agg(
        total("reported").alias("reported_deaths"),
        total("current").alias("current_deaths"),
        try_divide(total("reported"), total("current")).alias("inflation"),
    )


def reporting_completeness(
    deaths: DataFrame,
    years: range = STUDY_YEARS,
    horizons: Sequence[int] = REPORTING_HORIZONS,
) -> DataFrame:
    """Compute the share of each year's deaths reported within each horizon, in months.

    Reports with no ``received_at`` or with a null or negative death count are excluded.
    """
    has_valid_dates = in_years("year", years) & is_month() & isnotnull("received_at")
    delay_months = (
        month_index(year("received_at"), month("received_at")) - month_index()
    )
    deaths_by_delay = (
        deaths.filter(has_valid_dates & (col("deaths") >= 0))
        .groupBy("year", delay_months.alias("delay"))
        .agg(F.sum("deaths").alias("deaths"))
        .withColumn("within_months", explode_literals(horizons))
    )
    received_deaths = total("deaths", where=col("delay") <= col("within_months"))
    return deaths_by_delay.groupBy("year", "within_months").agg(
        received_deaths.alias("arrived_deaths"),
        try_divide(received_deaths, F.sum("deaths")).alias("share"),
    )


def month_gaps(deaths: DataFrame, years: range = STUDY_YEARS) -> DataFrame:
    """Find ranges of consecutive study months with no death count for each ``adm2`` code."""
    months = month_indexes(years)
    is_observed = in_years("year", years) & is_month() & isnotnull("deaths")
    month_offsets = deaths.filter(isnotnull("adm2")).select(
        "adm2", when(is_observed, month_index() - months[0]).alias("slot")
    )
    coverage_df = month_offsets.groupBy("adm2").agg(
        coverage_bitmap("slot", len(months)).alias("covered")
    )
    gap_start = col("start") + months[0]
    return coverage_df.select("adm2", inline(find_gaps("covered"))).select(
        "adm2",
        month_start(gap_start).alias("first_month"),
        month_start(gap_start + col("length") - 1).alias("last_month"),
        col("length").alias("month_count"),
    )
