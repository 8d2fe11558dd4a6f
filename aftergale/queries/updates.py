"""Tables maintained by streaming jobs and incremental batch loads.

Given the ``output_dir`` of a previous run, a stream processes only files that have arrived since.
The last three queries replay the input tables as their original delivery batches; the commands
``deliver`` and ``load-temperature`` load subsequent batches.
"""

from pyspark.sql import DataFrame, SparkSession

from aftergale.plans import incremental
from aftergale.plans.context import Results, Study
from aftergale.queries import cleaning, exposure, panels
from aftergale.queries.shared_sql import DERIVED_TABLES_SQL, YEARLY_SUMS_SQL
from aftergale.sources.tables import Tables
from aftergale.streaming.exposure import (
    alerts_job,
    clean_exposure_job,
    monthly_exposure_job,
)
from aftergale.streaming.mortality import deaths_after_exposure_job, regional_rates_job
from aftergale.streaming.temperature import monthly_temperature_job
from aftergale.study import STUDY_YEARS


def stream_clean_exposure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Clean new wind records, add their join key and append them to the cleaned table."""
    tables = Tables(spark, data_dir)
    path = Results(spark, output_dir).path("live_exposure")
    winds = tables.stream("storm_winds")
    recent_loads = tables.recent_loads("storm_winds", "adm2_id")
    return clean_exposure_job(
        winds, tables.boundaries, path, years, recent_loads
    ).catch_up()


STREAM_CLEAN_EXPOSURE_SQL = cleaning.CLEAN_EXPOSURE_SQL


def stream_monthly_exposure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Update monthly exposure and its trailing flags from new wind records."""
    tables = Tables(spark, data_dir)
    path = Results(spark, output_dir).path("live_monthly_exposure")
    winds = tables.stream("storm_winds")
    recent_loads = tables.recent_loads("storm_winds", "adm2_id")
    return monthly_exposure_job(
        winds, tables.boundaries, path, years, recent_loads
    ).catch_up()


STREAM_MONTHLY_EXPOSURE_SQL = exposure.TRAILING_EXPOSURE_SQL


def stream_exposure_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per storm and unit for each wind threshold reached (34 and 64 knots)."""
    path = Results(spark, output_dir).path("exposure_alerts")
    return alerts_job(Tables(spark, data_dir).stream("storm_winds"), path).catch_up()


STREAM_EXPOSURE_ALERTS_SQL = """
SELECT DISTINCT storm_id, adm2_id, threshold_knots
FROM (SELECT *, unnest([34, 64]) AS threshold_knots FROM storm_winds)
WHERE storm_id IS NOT NULL AND adm2_id IS NOT NULL
    AND NOT isnan(vmax_sust) AND vmax_sust * 1.94384e0 >= threshold_knots
"""


def stream_monthly_temperature(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Update the monthly mean temperatures from new readings."""
    readings = Tables(spark, data_dir).stream("daily_temperature")
    path = Results(spark, output_dir).path("live_monthly_temperature")
    return monthly_temperature_job(readings, path, years).catch_up()


STREAM_MONTHLY_TEMPERATURE_SQL = f"""{DERIVED_TABLES_SQL}
SELECT id_2, year, month, count(t2m) AS reading_count, avg(t2m) AS mean_temp_c
FROM readings WHERE file_year BETWEEN 2006 AND 2022 AND day IS NOT NULL GROUP BY ALL
"""


def stream_regional_crude_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each region's yearly deaths and crude death rate from new reports."""
    path = Results(spark, output_dir).path("live_regional_rates")
    return regional_rates_job(
        Tables(spark, data_dir).stream("death_counts"), path
    ).catch_up()


STREAM_REGIONAL_CRUDE_RATES_SQL = f"""{DERIVED_TABLES_SQL}
SELECT region, year, {YEARLY_SUMS_SQL},
    CASE WHEN mid_year_population > 0 THEN total_deaths / mid_year_population * 1000 END
        AS crude_death_rate,
    max(received_at) AS last_received_at
FROM deaths GROUP BY region, year
"""


def stream_deaths_after_exposure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Track deaths in the month of and after exposure as wind records and death reports arrive."""
    tables = Tables(spark, data_dir)
    job = deaths_after_exposure_job(
        tables.stream("death_counts"),
        tables.gazetteer,
        tables.stream("storm_winds"),
        tables.boundaries,
        Results(spark, output_dir).path("live_deaths_after_exposure"),
        years,
        tables.recent_loads("death_counts", "adm2"),
        tables.recent_loads("storm_winds", "adm2_id"),
    )
    return job.catch_up()


STREAM_DEATHS_AFTER_EXPOSURE_SQL = f"""{DERIVED_TABLES_SQL}
SELECT o.adm2_merge_key, year, month, peak_knots, count(*) AS outcome_rows,
    coalesce(sum(deaths), 0)::BIGINT AS deaths
FROM outcome o JOIN (
    SELECT adm2_merge_key, period, max(peak_knots) AS peak_knots
    FROM wind_echoes WHERE delay <= 1 GROUP BY ALL
) e ON e.adm2_merge_key = o.adm2_merge_key AND period = year::BIGINT * 12 + month
WHERE month BETWEEN 1 AND 12 AND peak_knots >= 34 GROUP BY ALL
"""


def panel_late_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
    cut_off: int = incremental.CUT_OFF_YEAR,
) -> DataFrame:
    """Write the sex panel from data received before the ``cut_off`` year, then merge late data."""
    study = Study(spark, data_dir, years)
    results = Results(spark, output_dir)
    panel = incremental.IncrementalSexPanel(study, results, cut_off)
    panel.merge_input()
    return panel.read()


PANEL_LATE_REFRESH_SQL = panels.SEX_STRATIFIED_PANEL_SQL


def death_reports_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: int = incremental.CUT_OFF_YEAR,
) -> DataFrame:
    """Upsert death reports, keeping the latest report for each key."""
    deliveries = incremental.split_deliveries_at_year(
        Tables(spark, data_dir).deaths, cut_off
    )
    return incremental.upsert_death_reports(Results(spark, output_dir), deliveries)


DEATH_REPORTS_UPSERT_SQL = f"""{DERIVED_TABLES_SQL}
SELECT adm2, office_id, year, month, sex, age_group, deaths, population, received_at FROM deaths
QUALIFY 1 = row_number() OVER (
    PARTITION BY adm2, office_id, year, month, sex, age_group
    ORDER BY received_at DESC NULLS LAST, deaths DESC NULLS LAST, population DESC NULLS LAST)
"""


def temperature_yearly_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Backfill monthly means, load the last two years one at a time, then reload the older one."""
    daily_readings = Tables(spark, data_dir).daily_temperature
    results = Results(spark, output_dir)
    backfill_years = years[:-2]
    previous_year = years[-2:-1]
    latest_year = years[-1:]
    for file_years in (backfill_years, previous_year, latest_year):
        incremental.load_temperature_years(results, daily_readings, file_years)
    return incremental.load_temperature_years(results, daily_readings, previous_year)


TEMPERATURE_YEARLY_LOAD_SQL = f"{DERIVED_TABLES_SQL} SELECT * FROM file_months"
