"""Data profiling and data quality checks for the raw records."""

from pyspark.sql import DataFrame, SparkSession

from aftergale.operators import profiling, validation
from aftergale.operators.exposure import TIME
from aftergale.operators.naming import named_totals
from aftergale.operators.tables import filter_years, union_with_label
from aftergale.queries.shared_sql import DERIVED_TABLES_SQL
from aftergale.sources.tables import Tables
from aftergale.study import NAME, STUDY_YEARS

RECORD_TABLES = ("storm_winds", "death_counts", "daily_temperature")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the wind, death and temperature records."""
    tables = Tables(spark, data_dir)
    profiles = {
        name: profiling.missing_profile(tables.read(name)) for name in RECORD_TABLES
    }
    return union_with_label("table_name", profiles)


MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, row_count, row_count - filled AS missing_count
    FROM (
        SELECT count(*) AS row_count, count(COLUMNS(*))
        FROM (SELECT * REPLACE (if(isnan({column}), NULL, {column}) AS {column}) FROM {table})
    ) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    """
    for table, column in zip(
        RECORD_TABLES, ("vmax_sust", "population", "t2m"), strict=True
    )
)


def unnamed_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count death rows with no unit name in either the area code lookup or the overrides."""
    tables = Tables(spark, data_dir)
    return profiling.missing_count(
        named_totals(tables.deaths, tables.gazetteer), NAME, "row_count"
    )


UNNAMED_ROW_COUNT_SQL = f"""{DERIVED_TABLES_SQL}
SELECT count(*) AS missing_count FROM outcome WHERE adm2_name IS NULL
"""


def string_cardinality(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Count distinct values in each string column of the wind records for the study years."""
    return profiling.string_cardinality(
        filter_years(Tables(spark, data_dir).winds, TIME, years)
    )


STRING_CARDINALITY_SQL = f"""{DERIVED_TABLES_SQL}
SELECT 'storm_id' AS column_name, count(DISTINCT [storm_id]) AS distinct_count FROM winds
UNION ALL SELECT 'adm2_id', count(DISTINCT [adm2_id]) FROM winds
"""


def approx_string_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column in the three large record tables."""
    tables = Tables(spark, data_dir)
    return union_with_label(
        "table_name",
        {
            name: profiling.approx_string_cardinality(tables.read(name))
            for name in RECORD_TABLES
        },
    )


def duplicate_death_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate death report keys, distinguishing exact duplicates from conflicting values."""
    return validation.find_duplicate_cells(Tables(spark, data_dir).deaths)


REPEATED_DEATH_CELLS_SQL = f"""{DERIVED_TABLES_SQL}
SELECT adm2, office_id, year, month, sex, age_group, count(*) AS row_count,
    count(DISTINCT row(deaths, population)) AS version_count,
    min(deaths) AS min_deaths, max(deaths) AS max_deaths
FROM deaths GROUP BY ALL HAVING count(*) > 1
"""


def outcome_month_gaps(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """List ranges of consecutive study months with no death count for each area code."""
    return validation.month_gaps(Tables(spark, data_dir).deaths, years)


OUTCOME_MONTH_GAPS_SQL = """
WITH due AS (
    SELECT adm2, unnest(range(DATE '2006-01-01', DATE '2023-01-01', INTERVAL 1 MONTH))::DATE AS day
    FROM (SELECT DISTINCT adm2 FROM death_counts WHERE adm2 IS NOT NULL)
), uncovered AS (
    SELECT *,
        year(day) * 12 + month(day) - row_number() OVER (PARTITION BY adm2 ORDER BY day) AS run
    FROM due ANTI JOIN (FROM death_counts WHERE deaths IS NOT NULL) d
        ON d.adm2 = due.adm2 AND d.year = year(day) AND d.month = month(day)
)
SELECT adm2, min(day) AS first_month, max(day) AS last_month, count(*)::INT AS month_count
FROM uncovered GROUP BY adm2, run
"""


def duplicate_report_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and superseded reports inflate death totals by region and year."""
    return validation.duplicate_inflation(Tables(spark, data_dir).deaths)


REPEAT_INFLATION_SQL = """
SELECT region, year, coalesce(sum(deaths), 0)::BIGINT AS reported_deaths,
    coalesce(sum(deaths) FILTER (age = 1), 0)::BIGINT AS current_deaths,
    reported_deaths / nullif(current_deaths, 0) AS inflation
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY region, adm2, office_id, year, month, sex, age_group
        ORDER BY received_at DESC NULLS LAST, deaths DESC NULLS LAST) AS age
    FROM death_counts
) GROUP BY region, year
"""


def reporting_completeness(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Measure death count completeness by reporting delay, to show when a storm can be assessed."""
    return validation.reporting_completeness(Tables(spark, data_dir).deaths, years)


REPORTING_COMPLETENESS_SQL = """
SELECT year, within_months,
    sum(if(received_at < make_date(year, month, 1) + to_months(within_months + 1), deaths, 0))
        ::BIGINT AS arrived_deaths,
    arrived_deaths / nullif(sum(deaths), 0) AS share
FROM (
    SELECT *, unnest([1, 2, 3, 6, 12, 24]) AS within_months FROM death_counts
    WHERE year BETWEEN 2006 AND 2022 AND month BETWEEN 1 AND 12
        AND deaths >= 0 AND received_at IS NOT NULL
) GROUP BY year, within_months
"""
