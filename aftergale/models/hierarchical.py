"""Excess deaths by unit, sex, age group and lag, with partial pooling across space and time.

Most of these cells have too few deaths for a direct estimate, so the model works in three steps.

1. Fit a Poisson model with period and temperature effects to the unexposed months of all units.
   Combined with each stratum's unexposed rate, this gives baseline deaths for months after storms.
2. Pool the rate ratio for each sex, age group and lag over all units.
3. Model each cell's ratio as the pooled ratio times a multiplier centred on 1, with area, unit and
   cell random effects whose variances are estimated by the method of moments. Update the multiplier
   sequentially from the neighbouring units, the unit's other cells and the cell itself, weighting
   each by its precision (hierarchical credibility, an empirical Bayes method).

Neighbours are units whose centres lie in the same or an adjacent grid tile. They are aggregated
per tile, which avoids a pairwise self-join of units.
"""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    isnotnull,
    isnull,
    lit,
    log1p,
    min_by,
    nullifzero,
    sqrt,
    struct,
    try_divide,
    when,
)

from aftergale.functions.columns import explode_literals
from aftergale.functions.geometry import bounding_box_centre
from aftergale.models.poisson import Z_95, Design, fit_for_prediction, period_factor
from aftergale.operators.joins import join_on_keys, lookup_join
from aftergale.operators.lookups import panel_join
from aftergale.operators.panels import PANEL_LAGS, lag_flag
from aftergale.operators.tables import union_by_name
from aftergale.operators.temperature import with_anomaly
from aftergale.storage.scratch import stage
from aftergale.study import STUDY_YEARS, UNIT, UNIT_MONTH_KEYS

STRATUM = ("sex", "age_group")
LAG = "lag_months"
GRID_DEGREES = 1.0

# Pseudocount added to death counts so that no estimated rate is 0 (Jeffreys prior).
_PRIOR_DEATHS = 0.5
_TILE = ("east", "north")


class _VarianceComponents(NamedTuple):
    """Multiplier variance between areas, units within an area, and cells within a unit."""

    area: float
    unit: float
    cell: float


def hierarchical_excess_model(
    outcome: DataFrame,
    panel: DataFrame,
    temperatures_df: DataFrame,
    boundaries: DataFrame,
    years: range = STUDY_YEARS,
    grid_degrees: float = GRID_DEGREES,
) -> DataFrame:
    """Estimate rate ratios and excess deaths, with 95% CIs, per observed unit, stratum and lag.

    ``outcome`` holds the valid death records with unit names that underlie ``unit_month_panel``,
    either as rows or aggregated by month, sex and age group. Each month counts once, at the lag of
    its latest exposure, so excess deaths are additive across cells. Cells with unknown sex or age,
    or whose stratum has no unexposed months, keep their death counts but have null estimates.
    """
    observed_df = stage(_cells(outcome, _fit_baseline(panel, temperatures_df, years)))
    cells_df = _with_pooled_ratio(observed_df.filter(isnotnull("expected_deaths")))
    cell_stats_df = stage(
        _with_unit_and_area_sums(cells_df, _assign_grid_tiles(boundaries, grid_degrees))
    )
    estimates_df = _apply_shrinkage(cell_stats_df, _estimate_variances(cell_stats_df))

    ratio = col("pooled_ratio") * col("multiplier")
    log_se = sqrt(
        log1p(col("variance") / F.pow("multiplier", 2)) + 1 / col("pooled_deaths")
    )
    ci_low, ci_high = (ratio * exp(z * log_se) for z in (-Z_95, Z_95))
    expected = col("expected_deaths")
    return union_by_name(estimates_df, observed_df.filter(isnull(expected))).select(
        UNIT,
        *STRATUM,
        LAG,
        "person_months",
        "deaths",
        expected,
        ratio.alias("rate_ratio"),
        ci_low.alias("ratio_low"),
        ci_high.alias("ratio_high"),
        (expected * (ratio - 1)).alias("excess_deaths"),
        (expected * (ci_low - 1)).alias("excess_low"),
        (expected * (ci_high - 1)).alias("excess_high"),
    )


def _fit_baseline(
    panel: DataFrame, temperatures_df: DataFrame, years: range
) -> DataFrame:
    """Return each unit-month's lag (null if unexposed) and rate relative to the unit base rate."""
    lag = coalesce(*(when(col(lag_flag(lag)) == 1, lag) for lag in PANEL_LAGS))
    anomaly = when(F.abs("anomaly_c") < float("inf"), col("anomaly_c")).otherwise(0)
    months_df = stage(
        with_anomaly(
            panel.join(temperatures_df, list(UNIT_MONTH_KEYS), "left"), UNIT
        ).select(
            *UNIT_MONTH_KEYS,
            "deaths",
            "population",
            lag.alias(LAG),
            anomaly.alias("anomaly"),
        )
    )
    design = Design({"anomaly": col("anomaly")}, [period_factor(years)])
    fit = fit_for_prediction(months_df.filter(isnull(LAG)), design)
    # Default to 1 for periods with no unexposed deaths, whose effect cannot be estimated.
    relative_rate = coalesce(nullifzero(fit.relative_rate()), lit(1))
    return months_df.select(*UNIT_MONTH_KEYS, LAG, relative_rate.alias("relative_rate"))


def _cells(outcome: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Compute observed deaths, expected deaths and a baseline reliability weight per cell.

    Scaling both counts by this weight, ``trust``, corrects the variance of their ratio for
    sampling error in the unexposed rate.
    """
    named_df = outcome.filter(isnotnull(UNIT))
    baseline_df = baseline_df.dropna(subset=list(UNIT_MONTH_KEYS))
    # A unit's aggregated row count is proportional to its month count, so no extra pass is needed.
    row_counts_df = baseline_df.select(UNIT, lit(1).alias("row_count"))
    joined_df = panel_join(named_df, baseline_df, loads=lambda: row_counts_df)
    totals_df = joined_df.groupBy(UNIT, *STRATUM, LAG).agg(
        F.sum("population").alias("person_months"),
        F.sum("deaths").alias("deaths"),
        F.sum(col("population") * col("relative_rate")).alias("weight"),
    )
    is_control = isnull(LAG) & isnotnull("sex") & isnotnull("age_group")
    unexposed_deaths, unexposed_weight = (
        F.max(when(is_control, col(name))).over(Window.partitionBy(UNIT, *STRATUM))
        for name in ("deaths", "weight")
    )
    cells_df = totals_df.withColumns(
        {
            "expected_deaths": col("weight")
            * (unexposed_deaths + _PRIOR_DEATHS)
            / unexposed_weight,
            "trust": unexposed_weight / (unexposed_weight + col("weight")),
        }
    )
    return cells_df.filter(isnotnull(LAG)).drop("weight")


def _with_pooled_ratio(cells_df: DataFrame) -> DataFrame:
    """Add the pooled ratio and reliability-weighted death counts.

    ``seen`` holds observed deaths and ``due`` holds expected deaths under the pooled ratio.
    """
    observed, expected = (
        col(name) * col("trust") for name in ("deaths", "expected_deaths")
    )
    pooled_deaths = F.sum(observed) + _PRIOR_DEATHS
    ratios_df = cells_df.groupBy(*STRATUM, LAG).agg(
        pooled_deaths.alias("pooled_deaths"),
        (pooled_deaths / (F.sum(expected) + _PRIOR_DEATHS)).alias("pooled_ratio"),
    )
    return lookup_join(cells_df, ratios_df, (*STRATUM, LAG)).withColumns(
        {"seen": observed, "due": expected * col("pooled_ratio")}
    )


def _assign_grid_tiles(boundaries: DataFrame, degrees: float) -> DataFrame:
    """Assign each unit to a grid tile, deduplicating boundary names by smallest ``shape_id``."""
    centre = bounding_box_centre("geometry")
    tile = struct(
        floor(centre["longitude"] / degrees).alias("east"),
        floor(centre["latitude"] / degrees).alias("north"),
    )
    return (
        boundaries.dropna(subset=["shape_name", "geometry"])
        .select("shape_id", col("shape_name").alias(UNIT), tile.alias("tile"))
        .groupBy(UNIT)
        .agg(min_by("tile", "shape_id").alias("tile"))
        .select(UNIT, "tile.*")
    )


def _with_unit_and_area_sums(cells_df: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add unit-level and area-level sums of ``seen``, ``due`` and squared ``due`` to each cell."""

    def build_sum_exprs(
        level: str, observed_col: str, expected_col: str
    ) -> Sequence[Column]:
        return (
            F.sum(observed_col).alias(f"{level}_seen"),
            F.sum(expected_col).alias(f"{level}_due"),
            F.sum(F.pow(expected_col, 2)).alias(f"{level}_squares"),
        )

    units_df = (
        cells_df.groupBy(UNIT)
        .agg(*build_sum_exprs("unit", "seen", "due"))
        .join(tiles, UNIT, "left")
    )
    neighbour_tile_keys = [
        (col(axis) + col("move")[i]).alias(axis) for i, axis in enumerate(_TILE)
    ]
    areas_df = (
        units_df.dropna(subset=list(_TILE))
        .withColumn("move", explode_literals(map(list, product((-1, 0, 1), repeat=2))))
        .groupBy(*neighbour_tile_keys)
        .agg(*build_sum_exprs("area", "unit_seen", "unit_due"))
    )
    return join_on_keys(cells_df, join_on_keys(units_df, areas_df, _TILE), [UNIT])


def _leave_one_out_sums(level: str) -> tuple[Column, Column, Column]:
    """Return the area sums excluding the cell's unit, or the unit sums excluding the cell."""
    prefix = "unit_" if level == "area" else ""
    observed = col(f"{prefix}seen")
    expected = col(f"{prefix}due")
    return (
        col(f"{level}_seen") - observed,
        col(f"{level}_due") - expected,
        col(f"{level}_squares") - F.pow(expected, 2),
    )


def _estimate_variances(cell_stats_df: DataFrame) -> _VarianceComponents:
    """Estimate variance components from area and unit covariances and extra-Poisson variance."""
    expected = col("due")
    residual = col("seen") - expected

    def estimate_covariance(level: str) -> Column:
        other_observed, other_expected, _ = _leave_one_out_sums(level)
        return try_divide(
            F.sum(residual * (other_observed - other_expected)),
            F.sum(expected * other_expected),
        )

    excess_variance = try_divide(
        F.sum(residual * residual - expected), F.sum(expected * expected)
    )
    moments = cell_stats_df.agg(
        estimate_covariance("area"), estimate_covariance("unit"), excess_variance
    ).first()
    area, unit, cell = (max(moment or 0.0, 0.0) for moment in moments)
    return _VarianceComponents(
        area, max(unit - area, 0.0), max(cell - max(unit, area), 0.0)
    )


def _apply_shrinkage(
    cell_stats_df: DataFrame, variances: _VarianceComponents
) -> DataFrame:
    """Add each cell's posterior ``multiplier`` and its ``variance``."""
    posterior_df = cell_stats_df.withColumns(
        {"multiplier": lit(1.0), "variance": lit(variances.area)}
    )
    cell_sums = (col("seen"), col("due"), lit(0.0))
    steps = (
        (_leave_one_out_sums("area"), variances.unit),
        (_leave_one_out_sums("unit"), variances.cell),
        (cell_sums, 0.0),
    )
    multiplier = col("multiplier")
    variance = col("variance")
    for (observed, expected, sum_of_squares), component_variance in steps:
        noise_variance = when(
            expected > 0,
            (expected + component_variance * sum_of_squares) / (expected * expected),
        )
        credibility = coalesce(variance / (variance + noise_variance), lit(0.0))
        observed_ratio = when(expected > 0, observed / expected).otherwise(multiplier)
        posterior_df = posterior_df.withColumns(
            {
                "multiplier": multiplier + credibility * (observed_ratio - multiplier),
                "variance": variance * (1 - credibility) + component_variance,
            }
        )
    return posterior_df
