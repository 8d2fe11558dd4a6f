"""Monthly temperature aggregates and data quality checks on the underlying daily readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aftergale.operators import temperature
from aftergale.plans import merging
from aftergale.plans.context import Results
from aftergale.queries.shared_sql import DERIVED_TABLES_SQL
from aftergale.sources.tables import Tables
from aftergale.study import STUDY_YEARS


def monthly_temperature(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = STUDY_YEARS,
) -> DataFrame:
    """Aggregate the yearly files to monthly means per ID, with names from the first year's file."""
    daily_readings = Tables(spark, data_dir).daily_temperature
    return merging.monthly_temperature(
        daily_readings, Results(spark, output_dir), years
    )


MONTHLY_TEMPERATURE_SQL = f"{DERIVED_TABLES_SQL} SELECT * FROM named_file_months"


def temperature_under_latest_names(
    spark: SparkSession, data_dir: str, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """Compute monthly means with names from the last year's file, to reflect renamed units."""
    daily_readings = Tables(spark, data_dir).daily_temperature
    return temperature.monthly_covariate(daily_readings, years, lookup_year=max(years))


TEMPERATURE_UNDER_LATEST_NAMES_SQL = f"""{DERIVED_TABLES_SQL}
SELECT m.* EXCLUDE (reading_count), n.name_2 AS adm2_merge_key
FROM file_months m
LEFT JOIN (SELECT DISTINCT id_2, name_2 FROM daily_temperature WHERE file_year = 2022) n
    ON n.id_2 IS NOT DISTINCT FROM m.id_2
"""


def pooled_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean and reading count per ID, pooled across all files."""
    return temperature.monthly_mean(Tables(spark, data_dir).daily_temperature)


POOLED_MONTHLY_MEANS_SQL = f"""{DERIVED_TABLES_SQL}
SELECT id_2, year, month, count(t2m) AS reading_count, avg(t2m) AS mean_temp_c
FROM readings GROUP BY ALL
"""


def temperature_anomalies(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Compute each monthly mean's deviation from the ID's long-run mean for that calendar month."""
    return temperature.temperature_anomalies(
        Tables(spark, data_dir).daily_temperature, years
    )


TEMPERATURE_ANOMALIES_SQL = f"""{DERIVED_TABLES_SQL}
SELECT *, avg(mean_temp_c) OVER (PARTITION BY id_2, month) AS normal_temp_c,
    mean_temp_c - normal_temp_c AS anomaly_c
FROM (
    SELECT id_2, year, month, avg(t2m) AS mean_temp_c FROM readings
    WHERE id_2 IS NOT NULL AND t2m IS NOT NULL AND year BETWEEN 2006 AND 2022 GROUP BY ALL
)
"""


def temperature_coverage(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Report the number of observed days and the longest gap in readings per ID and year."""
    return temperature.temperature_coverage(
        Tables(spark, data_dir).daily_temperature, years
    )


TEMPERATURE_COVERAGE_SQL = f"""{DERIVED_TABLES_SQL}, due AS (
    SELECT id_2, unnest(range(2006, 2023))::INT AS year
    FROM (SELECT DISTINCT id_2 FROM readings WHERE id_2 IS NOT NULL)
), marks AS (
    SELECT id_2, year, day, month FROM readings JOIN due USING (id_2, year) WHERE t2m IS NOT NULL
    UNION SELECT id_2, year, make_date(year + 1, 1, 1), NULL FROM due
)
SELECT id_2, year, count(month)::INT AS days_observed,
    count(DISTINCT month)::INT AS months_observed, max(day - previous - 1)::INT AS longest_gap_days
FROM (
    SELECT *, coalesce(lag(day) OVER (PARTITION BY id_2, year ORDER BY day),
        make_date(year - 1, 12, 31)) AS previous
    FROM marks
) GROUP BY ALL
"""


def temperature_name_audit(
    spark: SparkSession, data_dir: str, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """List each ID's name history, showing IDs with multiple names or none in the first file."""
    return temperature.temperature_name_audit(
        Tables(spark, data_dir).daily_temperature, years
    )


TEMPERATURE_NAME_AUDIT_SQL = """
SELECT *, count(*) FILTER (first_year = 2006) OVER (PARTITION BY id_2) AS lookup_names
FROM (
    SELECT id_2, name_2, min(file_year) AS first_year, max(file_year) AS last_year
    FROM daily_temperature WHERE file_year BETWEEN 2006 AND 2022 GROUP BY ALL
)
"""
