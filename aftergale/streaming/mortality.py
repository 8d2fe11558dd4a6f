"""Streaming jobs for death reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from aftergale.functions.aggregates import total
from aftergale.functions.columns import explode_range
from aftergale.functions.dates import in_years, is_month, month_index, month_parts
from aftergale.operators.exposure import KNOTS, clean_exposure
from aftergale.operators.joins import KeyCountsProvider
from aftergale.operators.mortality import regional_crude_rates
from aftergale.operators.naming import Gazetteer, with_names
from aftergale.operators.tables import union_by_name
from aftergale.streaming.sinks import StreamJob, upsert_to_table
from aftergale.study import STORM_KNOTS, STUDY_YEARS, UNIT, UNIT_MONTH_KEYS


def regional_rates_job(deaths: DataFrame, path: str) -> StreamJob:
    """Build a job that upserts total deaths and the crude death rate per region and year."""
    return upsert_to_table(regional_crude_rates(deaths), path, ("region", "year"))


def deaths_after_exposure_job(
    deaths: DataFrame,
    gazetteer: Gazetteer,
    winds: DataFrame,
    boundaries: DataFrame,
    path: str,
    years: range = STUDY_YEARS,
    death_key_counts: KeyCountsProvider | None = None,
    wind_key_counts: KeyCountsProvider | None = None,
) -> StreamJob:
    """Build a job that tracks each unit's deaths in an exposure month and the following month.

    A stream-stream join without a watermark would keep every record in state indefinitely and count
    a death row once per matching wind record. Instead, the streams are unioned and aggregated by
    unit-month. A row is emitted once both streams have contributed to it, in either order.
    """
    outcome_years = range(years[0], years[-1] + 2)
    valid = deaths.filter(in_years("year", outcome_years) & is_month())
    reports = with_names(
        valid.select("adm2", "year", "month", "deaths"), gazetteer, death_key_counts
    )
    exposures = (
        clean_exposure(winds, boundaries, years, wind_key_counts)
        .filter(col(KNOTS) >= STORM_KNOTS)
        .withColumn("index", explode_range(month_index(), month_index() + 1))
        .withColumns(month_parts("index"))
    )
    monthly = (
        union_by_name(
            reports.select(*UNIT_MONTH_KEYS, "deaths", lit(1).alias("report")),
            exposures.select(*UNIT_MONTH_KEYS, KNOTS),
        )
        .filter(isnotnull(UNIT))
        .groupBy(*UNIT_MONTH_KEYS)
        .agg(
            F.max(KNOTS).alias("peak_knots"),
            count("report").alias("outcome_rows"),
            total("deaths").alias("deaths"),
        )
    )
    matched = monthly.filter(isnotnull("peak_knots") & (col("outcome_rows") > 0))
    return upsert_to_table(matched, path, UNIT_MONTH_KEYS)
