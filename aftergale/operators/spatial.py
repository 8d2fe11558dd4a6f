"""Spatial statistics. ``edges`` is an adjacency list of ``shape_id``, ``neighbour_id`` pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    getbit,
    isnotnull,
    sqrt,
    stddev_pop,
    when,
)

from aftergale.functions.columns import explode_range, explode_literals
from aftergale.functions.dates import in_years, is_month
from aftergale.functions.missing import is_finite
from aftergale.operators.donors import nearest_donors
from aftergale.operators.joins import lookup_join
from aftergale.operators.tables import (
    repartition_for_fanout,
    fill_missing,
    union_by_name,
)
from aftergale.operators.temperature import TEMPERATURE, unit_temperatures
from aftergale.storage.scratch import stage
from aftergale.study import STUDY_YEARS, UNIT

# Two-sided critical value at the 5% significance level, assuming spatial randomness.
CRITICAL_Z_SCORE = 1.96
# Values with a standard deviation below this threshold are treated as constant.
MIN_SPREAD = 1e-6


def score_hotspots(
    df: DataFrame, edges: DataFrame, value_col: str, period_col: str = "year"
) -> DataFrame:
    """Compute the Getis-Ord Gi* hotspot score for each shape and period.

    Expects one row per shape and period, and drops rows with a null period or non-finite value.
    A neighbourhood is a shape plus its neighbours. Adds ``neighbourhood_size``,
    ``neighbourhood_mean``, ``hotspot_score`` and ``status`` (hot, cold or neither). Score and
    status are null if a shape has no neighbours, is adjacent to every other shape, or all values
    in the period are equal.
    """
    valid_df = stage(df.filter(isnotnull(period_col) & is_finite(value_col)))
    neighbour_values = valid_df.select(
        col("shape_id").alias("neighbour_id"), period_col, value_col
    )
    neighbours = edges.filter(col("shape_id") != col("neighbour_id")).join(
        neighbour_values, "neighbour_id"
    )
    members = union_by_name(
        *(
            part.select("shape_id", period_col, value_col)
            for part in (valid_df, neighbours)
        )
    )
    neighbourhood_stats = members.groupBy("shape_id", period_col).agg(
        count("*").alias("neighbourhood_size"),
        avg(value_col).alias("neighbourhood_mean"),
    )
    period_stats = valid_df.groupBy(period_col).agg(
        count("*").alias("_rows"),
        avg(value_col).alias("_mean"),
        stddev_pop(value_col).alias("_sd"),
    )
    joined_df = lookup_join(
        valid_df.join(neighbourhood_stats, ["shape_id", period_col]),
        period_stats,
        [period_col],
    )

    size = col("neighbourhood_size")
    row_count = col("_rows")
    stddev = col("_sd")
    standardised_diff = (col("neighbourhood_mean") - col("_mean")) / stddev
    is_scorable = (size > 1) & (size < row_count) & (stddev >= MIN_SPREAD)
    z_score = when(
        is_scorable,
        standardised_diff * sqrt(size * (row_count - 1.0) / (row_count - size)),
    )
    status = (
        when(z_score >= CRITICAL_Z_SCORE, "hot")
        .when(z_score <= -CRITICAL_Z_SCORE, "cold")
        .when(is_scorable, "neither")
    )
    hotspot_cols = (
        size,
        "neighbourhood_mean",
        z_score.alias("hotspot_score"),
        status.alias("status"),
    )
    return joined_df.select(*df.columns, *hotspot_cols)


def fill_temperature_gaps(
    boundaries: DataFrame,
    monthly_df: DataFrame,
    edges: DataFrame,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Return an observed or imputed temperature for every boundary and month in ``years``.

    The observed value is the mean of the finite ``monthly_df`` values matching the boundary's name.
    If a gap cannot be imputed, ``mean_temp_c`` and ``hops`` are null and ``donor_count`` is 0.
    """
    shapes = boundaries.select("shape_id", "shape_name")
    unit_means = unit_temperatures(
        monthly_df.filter(is_finite(TEMPERATURE) & in_years("year", years))
    )
    observed_df = shapes.join(
        unit_means.withColumnRenamed(UNIT, "shape_name"), "shape_name"
    )
    year_grid = repartition_for_fanout(shapes, "shape_id").withColumn(
        "year", explode_literals(years)
    )
    imputed_df = impute_from_nearest(observed_df, edges, TEMPERATURE, boundaries)
    month_grid = year_grid.withColumn("month", explode_range(1, 12))
    filled_df = month_grid.join(imputed_df, ["shape_id", "year", "month"], "left")
    output_cols = *shapes.columns, "year", "month", TEMPERATURE, "hops", "donor_count"
    return fill_missing(filled_df, ["donor_count"]).select(*output_cols)


def impute_from_nearest(
    observed_df: DataFrame,
    edges: DataFrame,
    value_col: str,
    boundaries: DataFrame | None = None,
) -> DataFrame:
    """Impute ``value_col`` for each shape and month as the mean of its nearest donors.

    Donors are the rows of ``observed_df``, unique by ``shape_id``, ``year`` and ``month``; an
    observed shape is its own nearest donor. ``hops`` is the distance to the nearest donors over
    undirected edges, and ``donor_count`` is their number. Shape-months with no reachable donor are
    omitted. ``boundaries`` is only used to reduce the number of search passes on large maps.
    """
    donors = stage(
        observed_df.filter(is_month()).select("shape_id", "year", "month", value_col)
    )
    candidates = nearest_donors(donors, edges, boundaries).withColumn(
        "month", explode_range(1, 12)
    )
    donor_values = candidates.filter(getbit("months", "month") == 1).join(
        donors.withColumnRenamed("shape_id", "donor"), ["donor", "year", "month"]
    )
    return donor_values.groupBy("shape_id", "year", "month").agg(
        avg(value_col).alias(value_col),
        F.min("hops").alias("hops"),
        count("*").alias("donor_count"),
    )
