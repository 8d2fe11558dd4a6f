"""Record-level and storm-level aggregations of classified wind data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from aftergale.functions.aggregates import distinct_sketch, estimate_distinct_count
from aftergale.functions.wind import classify_bands
from aftergale.operators.exposure import CATEGORY, KNOTS, TIME
from aftergale.study import STORM_KNOTS, TYPHOON_KNOTS


def frequency_table(df: DataFrame, *keys: str, weight: str | None = None) -> DataFrame:
    """Group by ``keys`` and return the row count, or the sum of ``weight`` if given, as ``n``."""
    return df.groupBy(*keys).agg((F.sum(weight) if weight else count("*")).alias("n"))


def yearly_category_counts(
    classified_df: DataFrame,
    category_col: str = CATEGORY,
    exclude: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Count records (not storms) by year and category, optionally excluding one category."""
    if exclude is not None:
        classified_df = classified_df.filter(col(category_col) != exclude)
    return frequency_table(classified_df, "year", category_col, weight=weight)


def yearly_storm_counts(classified_df: DataFrame) -> DataFrame:
    """Count distinct storms and their records by start year and peak wind category."""
    storms = (
        classified_df.filter(isnotnull("storm_id"))
        .groupBy("storm_id")
        .agg(
            F.min("year").alias("year"),
            classify_bands(F.max(KNOTS)).alias(CATEGORY),
            count("*").alias("records"),
        )
    )
    return storms.groupBy("year", CATEGORY).agg(
        count("*").alias("storm_count"), F.sum("records").alias("record_count")
    )


def storm_footprints(classified_df: DataFrame) -> DataFrame:
    """Summarise each storm's time range, unit counts by wind threshold, and peak wind."""
    storm_units = (
        classified_df.filter(isnotnull("storm_id"))
        .groupBy("storm_id", "adm2_id")
        .agg(
            F.min(TIME).alias("first"),
            F.max(TIME).alias("last"),
            F.max(KNOTS).alias("knots"),
        )
    )
    unit_id, knots = col("adm2_id"), col("knots")
    peak_sort_key = when(isnotnull(knots), struct(-knots, isnull(unit_id), unit_id))
    return storm_units.groupBy("storm_id").agg(
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
        count(unit_id).alias("units_reached"),
        count(when(knots >= STORM_KNOTS, unit_id)).alias("units_exposed"),
        count(when(knots >= TYPHOON_KNOTS, unit_id)).alias("units_typhoon"),
        F.max(knots).alias("peak_knots"),
        min_by(unit_id, peak_sort_key).alias("peak_adm2_id"),
    )


def monthly_storm_sketches(classified_df: DataFrame) -> DataFrame:
    """Compute monthly record counts and distinct-count sketches of storms and exposed units."""
    is_exposed = isnotnull("adm2_id") & (col(KNOTS) >= STORM_KNOTS)
    return classified_df.groupBy("year", "month").agg(
        count("*").alias("record_count"),
        distinct_sketch("storm_id", where=isnotnull("storm_id")).alias("storms"),
        distinct_sketch("adm2_id", where=is_exposed).alias("exposed_units"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct storms and exposed units by month, year and overall from the sketches."""
    grain = get(lit(["month", "year", "all"]), grouping("year") + grouping("month"))
    rollup_df = sketches.rollup("year", "month").agg(
        grain.alias("grain"),
        F.sum("record_count").alias("record_count"),
        estimate_distinct_count("storms").alias("storm_estimate"),
        estimate_distinct_count("exposed_units").alias("exposed_unit_estimate"),
    )
    return rollup_df.select(
        "grain",
        "year",
        "month",
        "record_count",
        "storm_estimate",
        "exposed_unit_estimate",
    )
