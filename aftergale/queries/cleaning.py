"""Queries that clean the two main sources and run the full study."""

from pyspark.sql import DataFrame, SparkSession

from aftergale.plans import cleaning
from aftergale.plans.context import Results, Study
from aftergale.plans.full_study import run_study
from aftergale.queries.shared_sql import DERIVED_TABLES_SQL
from aftergale.study import STUDY_YEARS


def clean_exposure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Add dates, categories and unit names to the wind records, and write them for merging."""
    return cleaning.clean_exposure(
        Study(spark, data_dir, years), Results(spark, output_dir)
    )


CLEAN_EXPOSURE_SQL = f"{DERIVED_TABLES_SQL} SELECT * FROM exposure"


def clean_outcome(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a unit name and join key to the coded death counts, and write them for merging."""
    return cleaning.clean_outcome(Study(spark, data_dir), Results(spark, output_dir))


CLEAN_OUTCOME_SQL = f"{DERIVED_TABLES_SQL} SELECT * FROM outcome"


def cleaning_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Clean and write both sources, and report read, written and unmatched counts."""
    return cleaning.cleaning_run(
        Study(spark, data_dir, years), Results(spark, output_dir)
    )


CLEANING_RUN_SQL = f"""{DERIVED_TABLES_SQL},
outcome_names AS (SELECT adm2_name FROM outcome),
exposure_names AS (SELECT adm2_name FROM exposure)
SELECT 'wind_rows_read' AS measure, count(*) AS value FROM storm_winds
UNION ALL SELECT 'death_rows_read', count(*) FROM death_counts
UNION ALL SELECT 'exposure_rows_written', count(*) FROM exposure
UNION ALL SELECT 'outcome_rows_written', count(*) FROM outcome
UNION ALL SELECT 'outcome_rows_unnamed', count(*) FROM outcome WHERE adm2_name IS NULL
UNION ALL SELECT 'codes_unnamed', count(DISTINCT [regexp_replace(adm2, '^PH', '')])
    FROM death_counts LEFT JOIN area_codes
        ON correspondence_code IS NOT DISTINCT FROM regexp_replace(adm2, '^PH', '')
    WHERE name IS NULL
UNION ALL SELECT 'names_shared', count(*) FROM (FROM outcome_names INTERSECT FROM exposure_names)
UNION ALL SELECT 'names_outcome_only', count(*)
    FROM (FROM outcome_names EXCEPT FROM exposure_names)
UNION ALL SELECT 'names_exposure_only', count(*)
    FROM (FROM exposure_names EXCEPT FROM outcome_names)
"""


def death_counts_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Write valid and invalid death rows separately, and return the invalid rows with a reason."""
    return cleaning.validate_deaths(
        Study(spark, data_dir, years), Results(spark, output_dir)
    )


DEATH_COUNTS_VALIDATION_SQL = f"""{DERIVED_TABLES_SQL}
SELECT *, CASE
    WHEN regexp_full_match(adm2, 'PH[0-9]{{9}}') IS NOT TRUE THEN 'bad_code'
    WHEN (year BETWEEN 2006 AND 2022) IS NOT TRUE THEN 'bad_year'
    WHEN (month BETWEEN 1 AND 12) IS NOT TRUE THEN 'bad_month'
    WHEN (deaths >= 0) IS NOT TRUE THEN 'bad_deaths'
    WHEN (population > 0 AND isfinite(population)) IS NOT TRUE THEN 'bad_population'
END AS reason
FROM deaths WHERE reason IS NOT NULL
"""


def study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Build all study outputs, skipping those completed by an earlier run."""
    return run_study(Study(spark, data_dir, years), Results(spark, output_dir))
