"""Panel datasets that join death counts to cyclone exposure."""

from pyspark.sql import DataFrame, SparkSession

from aftergale.operators import panels
from aftergale.operators.exposure import monthly_exposure
from aftergale.operators.naming import named_totals
from aftergale.plans import cleaning, merging
from aftergale.plans.context import Results, Study, run_concurrently
from aftergale.plans.raw_panel import build_panel_from_files
from aftergale.queries.shared_sql import DERIVED_TABLES_SQL
from aftergale.study import LAGS, STUDY_YEARS, UNIT_MONTH_KEYS


def exposure_outcome_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Build the main panel: death rows joined to their unit's recent exposure, wind and storms."""
    study = Study(spark, data_dir, years)
    results = Results(spark, output_dir)
    run_concurrently(
        spark,
        lambda: cleaning.write_outcome(study, results),
        lambda: cleaning.write_exposure(study, results),
    )
    return merging.merge_cleaned(results, study.outcome_loads)


EXPOSURE_OUTCOME_PANEL_SQL = f"{DERIVED_TABLES_SQL} SELECT * FROM panel"


def raw_files_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Build the main panel from the raw source files, keeping all columns of the death files."""
    study = Study(spark, data_dir, years)
    raw_dfs = study.read("death_files"), study.read("wind_files")
    return build_panel_from_files(*raw_dfs, study, Results(spark, output_dir))


def calendar_exposure_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Build the main panel with calendar-month windows, so lags need no later wind record."""
    return merging.write_main_panel(
        Study(spark, data_dir, years), Results(spark, output_dir), "calendar"
    )


CALENDAR_EXPOSURE_PANEL_SQL = f"""{DERIVED_TABLES_SQL}
SELECT * EXCLUDE (calendar_1month, calendar_3month) REPLACE (
    calendar_1month AS cyclone_exposure_1month, calendar_3month AS cyclone_exposure_3month)
FROM panel_on_both_bases
"""


def sex_stratified_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Aggregate the main panel by unit, month and sex, and write the result."""
    return merging.write_sex_panel(
        Study(spark, data_dir, years), Results(spark, output_dir)
    )


SEX_STRATIFIED_PANEL_SQL = f"""{DERIVED_TABLES_SQL}
SELECT adm2_merge_key, year, month, sex, cyclone_exposure_1month,
    CASE WHEN count(deaths) = count(*) THEN sum(deaths)::BIGINT END AS deaths,
    CASE WHEN count(population) = count(*) THEN avg(population) END AS population
FROM panel GROUP BY ALL
"""


def panel_with_temperature(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Write the main panel, then left join the mean temperature for each unit-month."""
    study = Study(spark, data_dir, years)
    results = Results(spark, output_dir)
    merging.write_main_panel(study, results)
    return merging.add_temperature(
        results, study.unit_temperatures(), study.outcome_loads
    )


PANEL_WITH_TEMPERATURE_SQL = f"""{DERIVED_TABLES_SQL}
SELECT panel.*, mean_temp_c
FROM panel LEFT JOIN unit_temperatures USING (adm2_merge_key, year, month)
"""


def unit_month_panel(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Return deaths, population, peak wind and calendar lags per unit-month for modelling."""
    return Study(spark, data_dir, years).unit_months().drop(*map(panels.lag_peak, LAGS))


UNIT_MONTH_PANEL_SQL = f"{DERIVED_TABLES_SQL} SELECT * FROM unit_months"


def lag_basis_comparison(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Cross-tabulate panel rows and deaths by row-based and calendar-based exposure flags."""
    study = Study(spark, data_dir, years)
    return panels.lag_basis_comparison(study.deaths, study.gazetteer, study.exposure())


LAG_BASIS_COMPARISON_SQL = f"""{DERIVED_TABLES_SQL}
SELECT exposure_window, year, row_flag, calendar_flag,
    count(*) AS row_count, coalesce(sum(deaths), 0)::BIGINT AS deaths
FROM (
    SELECT year, deaths, unnest(['1month', '3month']) AS exposure_window,
        unnest([cyclone_exposure_1month, cyclone_exposure_3month]) AS row_flag,
        unnest([calendar_1month, calendar_3month]) AS calendar_flag
    FROM panel_on_both_bases
) GROUP BY ALL
"""


def lost_exposure(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """List exposed unit-months dropped from the panel because they have no matching death row."""
    study = Study(spark, data_dir, years)
    monthly_totals = named_totals(study.deaths, study.gazetteer, ("year", "month"))
    return panels.unmatched_exposure(study.exposure(), monthly_totals)


LOST_EXPOSURE_SQL = f"""{DERIVED_TABLES_SQL}
SELECT adm2_merge_key, year, month, peak_knots,
    CASE WHEN EXISTS (FROM outcome o WHERE o.adm2_merge_key IS NOT DISTINCT FROM m.adm2_merge_key)
         THEN 'month_absent' ELSE 'unknown_unit' END AS reason
FROM wind_months m
WHERE cyclone_exposure = 1 AND NOT EXISTS (
    FROM outcome o WHERE o.adm2_merge_key IS NOT DISTINCT FROM m.adm2_merge_key
        AND o.year = m.year AND o.month = m.month)
"""


def same_month_exposure(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Join death rows to same-month exposure, peak wind and storm count, defaulting to zero."""
    study = Study(spark, data_dir, years)
    exposure = monthly_exposure(study.exposure())
    measure_cols = exposure.drop(*UNIT_MONTH_KEYS).columns
    return study.measured_outcome(exposure).select(
        *UNIT_MONTH_KEYS, "deaths", *measure_cols
    )


SAME_MONTH_EXPOSURE_SQL = f"""{DERIVED_TABLES_SQL}
SELECT o.adm2_merge_key, o.year, o.month, o.deaths,
    coalesce(cyclone_exposure, 0) AS cyclone_exposure,
    coalesce(max_wind_knots, 0) AS max_wind_knots, coalesce(storm_count, 0) AS storm_count
FROM outcome o LEFT JOIN wind_months m
    ON m.adm2_merge_key IS NOT DISTINCT FROM o.adm2_merge_key
    AND m.year = o.year AND m.month = o.month
"""


def totals_by_code_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum deaths and population over offices and ages; a sum is null if any input is missing."""
    group_keys = ("adm2", "year", "month", "sex")
    return panels.stratified_collapse(
        Study(spark, data_dir).deaths, group_keys, population_agg="sum"
    )


CODED_SEX_TOTALS_SQL = f"""{DERIVED_TABLES_SQL}
SELECT adm2, year, month, sex,
    CASE WHEN count(deaths) = count(*) THEN sum(deaths)::BIGINT END AS deaths,
    CASE WHEN count(population) = count(*) THEN sum(population) END AS population
FROM deaths GROUP BY ALL
"""
