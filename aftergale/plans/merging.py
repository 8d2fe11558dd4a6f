"""The merging stage: join exposure and temperature to the death counts and write the panels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aftergale.operators.exposure import LagBasis, exposure_windows, monthly_exposure
from aftergale.operators.joins import KeyCountsProvider
from aftergale.operators.lookups import panel_join
from aftergale.operators.panels import (
    exposure_outcome_panel,
    sex_stratified_panel,
    stratified_collapse,
)
from aftergale.operators.temperature import monthly_covariate
from aftergale.plans.cleaning import read_stored_exposure, read_stored_outcome
from aftergale.plans.context import Results, Study
from aftergale.sources import schemas
from aftergale.sources.yearly import require_years

PANEL = "exposure_outcome_panel"
CALENDAR_PANEL = "calendar_exposure_panel"
SEX_PANEL = "sex_stratified_panel"
TEMPERATURE = "monthly_temperature"


def merge_cleaned(
    results: Results, loads: KeyCountsProvider | None = None
) -> DataFrame:
    """Build and write the main panel from the cleaning stage's exposure and outcome tables."""
    cleaned = read_stored_exposure(results), read_stored_outcome(results)
    return results.store_csv(PANEL, exposure_outcome_panel(*cleaned, loads=loads))


def write_main_panel(
    study: Study, results: Results, basis: LagBasis = "rows"
) -> DataFrame:
    """Clean the input tables and write the main panel using the given lag basis."""
    panel = study.measured_outcome(
        exposure_windows(monthly_exposure(study.exposure()), basis)
    )
    return results.store_csv(PANEL if basis == "rows" else CALENDAR_PANEL, panel)


def read_stored_panel(results: Results) -> DataFrame:
    """Read the main panel written by an earlier job."""
    return results.read_csv(PANEL, schemas.MERGED_PANEL)


def collapse_stored(results: Results) -> DataFrame:
    """Aggregate the stored main panel into the sex-stratified panel and write it."""
    return results.store_csv(SEX_PANEL, stratified_collapse(read_stored_panel(results)))


def write_sex_panel(study: Study, results: Results) -> DataFrame:
    """Build and write the sex-stratified panel directly from the input tables."""
    panel = sex_stratified_panel(study.deaths, study.death_gazetteer, study.exposure())
    return results.store_csv(SEX_PANEL, panel)


def monthly_temperature(
    daily: DataFrame, results: Results, years: Sequence[int]
) -> DataFrame:
    """Write monthly means with unit names for the given file years, which must all be present."""
    require_years(daily, years)
    return results.store(TEMPERATURE, monthly_covariate(daily, years))


def add_temperature(
    results: Results, temperatures: DataFrame, loads: KeyCountsProvider | None = None
) -> DataFrame:
    """Join one temperature per unit-month to the stored main panel, or null if unmatched."""
    enriched = panel_join(read_stored_panel(results), temperatures, loads=loads)
    return results.store("panel_with_temperature", enriched)
