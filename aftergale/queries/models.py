"""Model-fitting queries. These have no SQL equivalent, so tests use brute-force reference fits."""

from pyspark.sql import DataFrame, SparkSession

from aftergale.models import (
    baseline,
    bootstrap,
    diagnostics,
    effects,
    forecast,
    hierarchical,
    per_unit,
)
from aftergale.operators.naming import named_totals
from aftergale.operators.panels import sex_stratified_panel, stratum_months
from aftergale.operators.sizing import spread
from aftergale.operators.validation import filter_valid_deaths
from aftergale.plans.context import Study
from aftergale.study import STUDY_YEARS


def rate_ratio_bootstrap(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Estimate the crude rate ratio's confidence interval with a cluster bootstrap over units."""
    return bootstrap.rate_ratio_bootstrap(Study(spark, data_dir, years).unit_months())


def two_way_baseline(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Estimate expected deaths in the absence of storms from unit and month fixed effects."""
    return baseline.two_way_baseline(Study(spark, data_dir, years).unit_months(), years)


def sex_exposure_model(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Fit the death-rate effect of recent exposure by sex, adjusted for unit, season and trend."""
    study = Study(spark, data_dir, years)
    panel = sex_stratified_panel(study.deaths, study.death_gazetteer, study.exposure())
    return effects.sex_exposure_model(panel, years)


def distributed_lag_model(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Estimate the effect of cyclone exposure on the death rate at lags of 0 to 3 months."""
    return effects.distributed_lag_model(
        Study(spark, data_dir, years).unit_months(), years
    )


def lag_model_diagnostics(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Check the lag model per unit for overdispersion, serial correlation and spikes in deaths."""
    panel = Study(spark, data_dir, years).unit_months()
    return diagnostics.residual_diagnostics(panel, effects.lag_design(years))


def wind_dose_response(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Estimate the change in death rate for each of four wind speed categories."""
    return effects.wind_dose_response(
        Study(spark, data_dir, years).unit_months(), years
    )


def age_exposure_model(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Fit the death-rate effect of recent exposure by age group to identify at-risk groups."""
    study = Study(spark, data_dir, years)
    age_totals = stratum_months(
        study.deaths, study.death_gazetteer, ["age_group"], years
    )
    return effects.stratum_exposure_model(
        age_totals, study.unit_months(), "age_group", years
    )


def temperature_adjusted_model(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Estimate the effect of exposure with and without adjusting for monthly temperature."""
    study = Study(spark, data_dir, years)
    return effects.temperature_adjusted_model(
        study.unit_months(), study.unit_temperatures(), years
    )


def unit_exposure_models(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Fit a death rate, trend and cyclone effect per unit to identify vulnerable units."""
    return per_unit.unit_exposure_models(
        Study(spark, data_dir, years).unit_months(), years
    )


def expected_deaths_forecast(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Train on the earlier study years and forecast monthly deaths for the last three."""
    return forecast.expected_deaths_forecast(
        Study(spark, data_dir, years).unit_months(), years
    )


def hierarchical_excess_model(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Estimate excess deaths by unit, sex, age and lag, with partial pooling across neighbours."""
    study = Study(spark, data_dir, years)
    group_keys = ("year", "month", *hierarchical.STRATUM)
    deaths = spread(filter_valid_deaths(study.deaths, years), "adm2", "year")
    totals = named_totals(deaths, study.death_gazetteer, group_keys)
    return hierarchical.hierarchical_excess_model(
        totals, study.unit_months(), study.unit_temperatures(), study.boundaries, years
    )
