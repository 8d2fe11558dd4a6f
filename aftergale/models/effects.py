"""Effects of cyclone exposure on death rates, adjusted for unit, season and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from aftergale.functions.columns import explode_literals, flag
from aftergale.functions.wind import classify_bands
from aftergale.models.poisson import (
    Z_95,
    Design,
    Fit,
    empty_fit,
    fit_poisson,
    fit_poisson_by,
    season_factor,
    year_factor,
    centred_year,
)
from aftergale.operators.panels import (
    PANEL_LAGS,
    RECENT,
    exposed_within,
    lag_flag,
    peak_wind_within,
)
from aftergale.operators.tables import literal_table
from aftergale.operators.temperature import TEMPERATURE
from aftergale.operators.validation import filter_valid_deaths
from aftergale.study import STUDY_YEARS, UNIT, UNIT_MONTH_KEYS

# Lower bounds, in knots, for tropical storm, severe tropical storm, typhoon and super typhoon.
WIND_GRADES = (34, 48, 64, 100)

_ESTIMATE = "rate_ratio double, ci_low double, ci_high double"


def _get_rate_ratios(fit: Fit, *covariates: str) -> list[float | None]:
    """Return the rate ratios of ``covariates``, or all nulls if any is not identifiable."""
    return [
        fit.ratio(name) if fit.determines(*covariates) else None for name in covariates
    ]


def _get_rate_ratio_with_ci(
    fit: Fit, covariate: str, *other_covariates: str
) -> list[float | None]:
    """Return a rate ratio and its 95% CI, or nulls if any given covariate is not identifiable."""
    is_identifiable = fit.determines(covariate, *other_covariates)
    return [
        fit.ratio(covariate, z) if is_identifiable else None for z in (0, -Z_95, Z_95)
    ]


def sex_exposure_model(sex_panel: DataFrame, years: range = STUDY_YEARS) -> DataFrame:
    """Fit the recent-exposure rate ratio and yearly trend per sex, adjusted for unit and season."""
    valid_df = filter_valid_deaths(sex_panel, years).dropna(subset=[UNIT, "sex"])
    design = Design(
        {"exposed": col(RECENT), "trend": centred_year(years)}, [season_factor()]
    )
    fits = fit_poisson_by(valid_df, design, col("sex"))
    return literal_table(
        sex_panel.sparkSession,
        [
            (sex, fit.row_count, *_get_rate_ratios(fit, "exposed", "trend"))
            for sex, fit in fits
        ],
        "sex string, row_count bigint, rate_ratio double, yearly_trend double",
    )


def lag_design(years: range = STUDY_YEARS) -> Design:
    """Build a design with an indicator per exposure lag, plus season and year fixed effects."""
    indicators = {lag_flag(lag): col(lag_flag(lag)) for lag in PANEL_LAGS}
    return Design(indicators, [season_factor(), year_factor(years)])


def distributed_lag_model(panel: DataFrame, years: range = STUDY_YEARS) -> DataFrame:
    """Estimate the rate ratio and 95% CI per exposure lag, adjusted for unit, season and year.

    The intervals assume Poisson variance and do not account for overdispersion.
    """
    fit = fit_poisson(panel, lag_design(years))
    indicators = fit.design.covariates
    rows = [
        (lag, fit.flagged_rows(name), *_get_rate_ratio_with_ci(fit, name, *indicators))
        for lag, name in zip(PANEL_LAGS, indicators, strict=True)
    ]
    schema = f"lag_months int, exposed_months bigint, {_ESTIMATE}"
    return literal_table(panel.sparkSession, rows, schema)


def wind_dose_response(
    panel: DataFrame, years: range = STUDY_YEARS, grades: Sequence[int] = WIND_GRADES
) -> DataFrame:
    """Estimate the rate ratio for each grade of peak wind over the current and previous month.

    Months below the lowest grade are the reference category. A ratio that rises with wind speed
    supports a real effect, and shows how much variation a single threshold hides.
    """
    labels = [str(knots) for knots in grades]
    grade = classify_bands(peak_wind_within(1), grades, ["below", *labels])
    indicators = {label: flag(grade == label) for label in labels}
    fit = fit_poisson(panel, Design(indicators, [season_factor(), year_factor(years)]))
    rows = [
        (int(name), fit.flagged_rows(name), *_get_rate_ratio_with_ci(fit, name))
        for name in indicators
    ]
    schema = f"from_knots int, exposed_months bigint, {_ESTIMATE}"
    return literal_table(panel.sparkSession, rows, schema)


def stratum_exposure_model(
    strata_df: DataFrame, panel: DataFrame, stratum_col: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Estimate the recent-exposure rate ratio and 95% CI for each value of ``stratum_col``.

    ``strata_df`` is the output of ``stratum_months`` for that column. Each stratum has its own
    unit, season and year fixed effects.
    """
    exposure_df = panel.select(
        *UNIT_MONTH_KEYS, flag(exposed_within(1)).alias("exposed")
    )
    design = Design({"exposed": col("exposed")}, [season_factor(), year_factor(years)])
    fits = fit_poisson_by(
        strata_df.join(exposure_df, list(UNIT_MONTH_KEYS), "left"),
        design,
        col(stratum_col),
    )
    rows = [
        (stratum, fit.row_count, *_get_rate_ratio_with_ci(fit, "exposed"))
        for stratum, fit in fits
    ]
    schema = f"{stratum_col} string, row_count bigint, {_ESTIMATE}"
    return literal_table(panel.sparkSession, rows, schema)


def temperature_adjusted_model(
    panel: DataFrame, temperatures_df: DataFrame, years: range = STUDY_YEARS
) -> DataFrame:
    """Estimate the recent-exposure rate ratio with and without adjusting for temperature.

    Both models use the same design on rows with temperature data; the unadjusted one sets it to 0.
    """
    variants = ("unadjusted", "adjusted")
    variants_df = panel.join(temperatures_df, list(UNIT_MONTH_KEYS)).withColumn(
        "variant", explode_literals(variants)
    )
    temperature = when(col("variant") == "adjusted", col(TEMPERATURE)).otherwise(0)
    design = Design(
        {"exposed": flag(exposed_within(1)), "degrees": temperature},
        [season_factor(), year_factor(years)],
    )
    fits = dict(fit_poisson_by(variants_df, design, col("variant")))
    unadjusted_fit, adjusted_fit = (
        fits.get(name) or empty_fit(design) for name in variants
    )
    return literal_table(
        panel.sparkSession,
        [
            (
                "unadjusted",
                unadjusted_fit.row_count,
                *_get_rate_ratios(unadjusted_fit, "exposed"),
                None,
            ),
            (
                "adjusted",
                adjusted_fit.row_count,
                *_get_rate_ratios(adjusted_fit, "exposed", "degrees"),
            ),
        ],
        "model string, row_count bigint, rate_ratio double, ratio_per_degree double",
    )
