"""Forecast deaths in the final study years from the earlier years.

A shared Poisson model estimates season, trend and the effect of each wind category and lag across
all units. Each unit then gets its own intercept and two regularized slopes: one for year and one
for log reported population, which changes when offices or strata with different death rates enter
or leave the data.

Overdispersed units are down-weighted by their dispersion, both in the shared model and when
estimating their own slopes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    tanh,
    try_divide,
    when,
)

from aftergale.functions.columns import ColumnOrName, as_column, flag
from aftergale.models.poisson import (
    Design,
    fit_for_prediction,
    level,
    season_factor,
    centred_year,
)
from aftergale.operators.panels import PANEL_LAGS, lag_peak
from aftergale.storage.scratch import stage
from aftergale.study import CATEGORY_LIMITS, STUDY_YEARS, UNIT, UNIT_MONTH_KEYS

HELD_OUT_YEARS = 3
# Prior standard deviations of the per-unit slopes: the change in log rate per year, and per unit
# of log population.
TREND_PRIOR_SD = 0.01
COVERAGE_PRIOR_SD = 0.3

# Round off floating-point differences from summation order so that reruns match exactly.
_DECIMALS = 4


def expected_deaths_forecast(
    panel: DataFrame, years: range = STUDY_YEARS, held_out_years: int = HELD_OUT_YEARS
) -> DataFrame:
    """Return observed deaths with naive and model forecasts for the last ``held_out_years`` years.

    The naive forecast uses only the unit's historical rate. For units absent from the training
    data, both forecasts fall back to the base rate across all units.
    """
    is_training = (col("year") <= years[-1] - held_out_years).alias("training")
    input_df = panel.select(
        *UNIT_MONTH_KEYS,
        "deaths",
        "population",
        *map(lag_peak, PANEL_LAGS),
        is_training,
    )
    months_df = stage(_with_dispersion(input_df))
    months_df = months_df.withColumn(
        "weight", col("population") * _predict_shared_rate(months_df, years)
    )

    weight_cols = {"naive_deaths": "population", "fitted": "weight"}
    rate_exprs = [
        level(F.sum("deaths"), F.sum(weight_col)).alias(weight_col)
        for weight_col in weight_cols.values()
    ]
    overall_rates = months_df.filter("training").agg(*rate_exprs).first()
    months_df = months_df.withColumns(
        {
            name: _scale_to_unit_level(weight_col, overall_rates[weight_col])
            for name, weight_col in weight_cols.items()
        }
    )
    months_df = _with_unit_slope(months_df, log("population"), COVERAGE_PRIOR_SD)
    months_df = _with_unit_slope(months_df, col("year"), TREND_PRIOR_SD)
    predicted = F.round("fitted", _DECIMALS).alias("predicted_deaths")
    return months_df.filter("NOT training").select(
        *UNIT_MONTH_KEYS, "deaths", "naive_deaths", predicted
    )


def _training_sum(column: ColumnOrName) -> Column:
    """Sum ``column`` over each unit's training rows, returning null if there are none."""
    return F.sum(when(col("training"), as_column(column))).over(
        Window.partitionBy(UNIT)
    )


def _scale_to_unit_level(weight_col: str, fallback_rate: float | None = 1.0) -> Column:
    """Scale ``weight_col`` so that it sums to the unit's deaths over the training rows."""
    unit_rate = level(_training_sum("deaths"), _training_sum(weight_col))
    return col(weight_col) * coalesce(unit_rate, lit(fallback_rate))


def _with_dispersion(months_df: DataFrame) -> DataFrame:
    """Add each unit's Pearson ``dispersion`` under a constant-rate model, floored at 1."""
    expected = col("flat")
    squared_residual = try_divide(F.pow(col("deaths") - expected, 2), expected)
    dispersion = greatest(
        _training_sum(squared_residual) / _training_sum(lit(1)), lit(1.0)
    )
    constant_rate_df = months_df.withColumn("flat", _scale_to_unit_level("population"))
    return constant_rate_df.withColumn("dispersion", dispersion).drop("flat")


def _predict_shared_rate(months_df: DataFrame, years: range) -> Column:
    wind_indicators = {
        f"{knots} knots at lag {lag}": flag(col(lag_peak(lag)) >= knots)
        for knots in CATEGORY_LIMITS
        for lag in PANEL_LAGS
    }
    design = Design(
        {"trend": centred_year(years), **wind_indicators}, [season_factor()]
    )
    downweighted_df = months_df.withColumn("deaths", col("deaths") / col("dispersion"))
    return fit_for_prediction(
        downweighted_df.filter("training"), design
    ).relative_rate()


def _with_unit_slope(
    months_df: DataFrame, covariate: Column, prior_sd: float
) -> DataFrame:
    """Adjust ``fitted`` by a per-unit slope on ``covariate``: one Newton step, shrunk towards 0."""
    fitted = col("fitted")
    centred = col("distance")
    weighted_mean = try_divide(_training_sum(fitted * covariate), _training_sum(fitted))
    information = (
        _training_sum(fitted * centred * centred) + col("dispersion") / prior_sd**2
    )
    slope = _training_sum((col("deaths") - fitted) * centred) / information
    # tanh bounds extreme adjustments while leaving small ones almost unchanged.
    adjustment = exp(tanh(coalesce(slope * centred, lit(0.0))))
    return (
        months_df.withColumn("distance", covariate - weighted_mean)
        .withColumn("fitted", fitted * adjustment)
        .withColumn("fitted", _scale_to_unit_level("fitted"))
    )
