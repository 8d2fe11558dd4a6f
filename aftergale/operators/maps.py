"""Source tables for choropleth maps. Values are aggregated first; geometry is joined last."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    isnull,
    lit,
    sha2,
    when,
)

from aftergale.functions.aggregates import total
from aftergale.functions.text import format_thousands
from aftergale.operators.exposure import KNOTS
from aftergale.operators.joins import join_on_keys
from aftergale.operators.lookups import boundary_join
from aftergale.operators.mortality import crude_rate, unit_totals
from aftergale.operators.tables import fill_missing, union_by_name
from aftergale.study import MID_YEAR_MONTH, NAME, STORM_KNOTS, TYPHOON_KNOTS, UNIT

# The range of rates that the colour scale of the yearly maps covers.
RATE_SCALE = (0, 9)


def totals_map_table(
    boundaries: DataFrame, outcome: DataFrame, key: str = NAME
) -> DataFrame:
    """Return every boundary with its total deaths, or null if no outcome row matches its name.

    The default key is the name before aliasing; pass ``adm2_merge_key`` to map aliased units too.
    """
    return boundary_join(boundaries, unit_totals(outcome, key), key).select(
        "shape_id",
        "shape_name",
        "total_deaths",
        format_thousands("total_deaths").alias("total_label"),
        "geometry",
    )


def reconciled_totals_map(boundaries: DataFrame, outcome: DataFrame) -> DataFrame:
    """Return totals by merge key with a match ``status``, including deaths without a boundary.

    The full outer join is written as a left join plus an anti join, because Spark can't split
    skewed partitions in a full outer join.
    """
    totals = unit_totals(outcome, UNIT)
    shapes = boundaries.withColumnRenamed("shape_name", UNIT)
    shape_totals = join_on_keys(shapes, totals, [UNIT]).withColumn(
        "status", when(isnull("total_deaths"), "no_data").otherwise("mapped")
    )
    unmatched = join_on_keys(
        totals, shapes.select(UNIT).distinct(), [UNIT], "left_anti"
    )
    return union_by_name(
        shape_totals, unmatched.withColumn("status", lit("no_boundary"))
    ).select("shape_id", UNIT, "status", "total_deaths", "geometry")


def rate_periods() -> tuple[str, Column]:
    """Return the coarsest grouping for a yearly rate: by year, with the mid-year month separate."""
    return "year", when(col("month") == MID_YEAR_MONTH, col("month")).alias("month")


def aggregate_rate_inputs(outcome: DataFrame) -> DataFrame:
    """Pre-aggregate deaths and population to the grain needed by a rate map and its checks."""
    return outcome.groupBy(NAME, UNIT, *rate_periods()).agg(
        total("deaths").alias("deaths"), total("population").alias("population")
    )


def distinct_shapes(boundaries: DataFrame) -> DataFrame:
    """Deduplicate boundaries by name and geometry, keeping the smallest id."""
    shapes = boundaries.groupBy("shape_name", sha2("geometry", 256)).agg(
        F.min("shape_id").alias("shape_id"), any_value("geometry").alias("geometry")
    )
    return shapes.select("shape_id", "shape_name", "geometry")


def rate_map_table(
    boundaries: DataFrame, outcome: DataFrame, limits: tuple[float, float] = RATE_SCALE
) -> DataFrame:
    """Return the crude rate per shape and year; ``fill_value`` is null outside ``limits``."""
    rates = crude_rate(outcome, (UNIT, "year"))
    rate = col("cdr_1000")
    return boundary_join(distinct_shapes(boundaries), rates, UNIT, "inner").select(
        "shape_id",
        "shape_name",
        "year",
        rate,
        when(rate.between(*limits), rate).alias("fill_value"),
        "geometry",
    )


def exposure_frequency_map(
    boundaries: DataFrame, classified_winds: DataFrame
) -> DataFrame:
    """Return each boundary's exposure frequency and peak wind, joined by id rather than name."""
    knots = col(KNOTS)
    records = classified_winds.withColumnRenamed("adm2_id", "shape_id")
    monthly_peaks = records.groupBy("shape_id", "year", "month").agg(
        F.max(knots).alias(KNOTS)
    )
    month_stats = monthly_peaks.groupBy("shape_id").agg(
        count_if(knots >= STORM_KNOTS).alias("exposed_months"),
        count_if(knots >= TYPHOON_KNOTS).alias("typhoon_months"),
        F.max(knots).alias("peak_knots"),
    )
    shape_storms = (
        records.filter(knots >= STORM_KNOTS).select("shape_id", "storm_id").distinct()
    )
    storm_counts = shape_storms.groupBy("shape_id").agg(
        count("*").alias("exposing_storms")
    )
    exposure_stats = month_stats.join(storm_counts, "shape_id", "left")
    count_cols = ["exposed_months", "typhoon_months", "exposing_storms"]
    joined = fill_missing(
        join_on_keys(boundaries, exposure_stats, ["shape_id"]), count_cols
    )
    return joined.select(
        "shape_id", "shape_name", *count_cols, "peak_knots", "geometry"
    )
