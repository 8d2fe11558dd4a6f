"""Individual preparation steps, exposed as queries for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff, to_date, year

from aftergale.functions.columns import membership_flag
from aftergale.functions.dates import (
    date_parts,
    month_label,
    parse_date,
    parse_timestamp,
)
from aftergale.functions.text import recode_values, strip_prefix, format_thousands
from aftergale.functions.wind import classify_bands, convert_units
from aftergale.operators.exposure import CATEGORY, EXPOSED, KNOTS, TIME
from aftergale.operators.mortality import unit_totals
from aftergale.operators.storms import frequency_table
from aftergale.operators.tables import (
    fill_missing,
    filter_missing,
    filter_years,
    union_by_name,
)
from aftergale.plans.context import Study
from aftergale.queries.shared_sql import DERIVED_TABLES_SQL
from aftergale.sources import schemas
from aftergale.sources.csv_files import ingest_csv
from aftergale.sources.tables import Tables
from aftergale.study import (
    CATEGORIES,
    CODE,
    EXPOSED_CATEGORIES,
    NAME,
    STUDY_YEARS,
    TYPHOON_KNOTS,
)

_VISIT = ("storm_id", "adm2_id", TIME)
_VISIT_SQL = "storm_id, adm2_id, date_time_max_wind"
_KNOTS_SQL = "if(isnan(vmax_sust), NULL, vmax_sust) * 1.94384e0"


def register_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the area register's code and name columns, which are used for name lookups."""
    return (
        Tables(spark, data_dir).read("area_codes").select(CODE, col("name").alias(NAME))
    )


REGISTER_NAMES_SQL = "SELECT correspondence_code, name AS adm2_name FROM area_codes"


def boundary_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundaries without the geometry column, which is pruned from the scan."""
    return Tables(spark, data_dir).boundaries.drop("geometry")


BOUNDARY_ATTRIBUTES_SQL = "SELECT * EXCLUDE (geometry) FROM boundaries"


def boundaries_as_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the boundary columns to match the cleaned wind records."""
    column_mapping = {"shape_id": "adm2_id", "shape_name": NAME}
    return Tables(spark, data_dir).boundaries.withColumnsRenamed(column_mapping)


BOUNDARIES_AS_UNITS_SQL = """
SELECT shape_id AS adm2_id, shape_name AS adm2_name, geometry FROM boundaries
"""


def wind_reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from peak wind to receipt, and flag records received in a later year."""
    delay_cols = {
        "delay_days": datediff(to_date("received_at"), to_date(TIME)),
        "in_later_year": year("received_at") > year(TIME),
    }
    return (
        Tables(spark, data_dir)
        .winds.withColumns(delay_cols)
        .select(*_VISIT, *delay_cols)
    )


WIND_REPORTING_DELAYS_SQL = f"""
SELECT {_VISIT_SQL}, (received_at::DATE - date_time_max_wind::DATE)::INT AS delay_days,
    year(received_at) > year(date_time_max_wind) AS in_later_year
FROM storm_winds
"""


def study_period_wind_records(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Return the storm ID, unit ID and timestamp of each wind record in the study years."""
    return filter_years(Tables(spark, data_dir).winds, TIME, years).select(*_VISIT)


STUDY_PERIOD_VISITS_SQL = f"{DERIVED_TABLES_SQL} SELECT {_VISIT_SQL} FROM winds"


def typhoon_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typhoon-strength wind records from all years."""
    return Tables(spark, data_dir).winds.filter(
        convert_units("vmax_sust") >= TYPHOON_KNOTS
    )


TYPHOON_RECORDS_SQL = f"SELECT * FROM storm_winds WHERE {_KNOTS_SQL} >= 64"


def records_missing_wind_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a missing wind speed, each of which makes its monthly maximum null."""
    return filter_missing(Tables(spark, data_dir).winds, "vmax_sust").select(*_VISIT)


VISITS_WITHOUT_WIND_SQL = (
    f"SELECT {_VISIT_SQL} FROM storm_winds WHERE {_KNOTS_SQL} IS NULL"
)


def zero_filled_winds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing wind speeds with 0, for tools that cannot handle missing values."""
    return fill_missing(Tables(spark, data_dir).winds, ["vmax_sust"])


WINDS_WITH_MISSING_AS_CALM_SQL = """
SELECT * REPLACE (coalesce(if(isnan(vmax_sust), NULL, vmax_sust), 0) AS vmax_sust) FROM storm_winds
"""


def temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (ID, name) pairs across all yearly temperature files."""
    return Tables(spark, data_dir).daily_temperature.select("id_2", "name_2").distinct()


TEMPERATURE_SERIES_SQL = "SELECT DISTINCT id_2, name_2 FROM daily_temperature"


def all_code_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the area register's names with the manual name overrides."""
    register, overrides = map(
        Tables(spark, data_dir).read, ("area_codes", "name_overrides")
    )
    return union_by_name(
        register.select("name", CODE, "geographic_level"),
        overrides.withColumnRenamed("manual_name", "name"),
    )


ALL_CODE_NAMES_SQL = """
SELECT name, correspondence_code, geographic_level FROM area_codes
UNION ALL SELECT manual_name, correspondence_code, NULL FROM name_overrides
"""


def parsed_wind_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and parse each distinct timestamp string in the raw wind files (null if invalid)."""
    records = ingest_csv(
        Tables(spark, data_dir).read("wind_files"), schemas.build_string_schema(TIME)
    )
    return frequency_table(records, TIME).withColumn("time", parse_timestamp(TIME))


def parsed_temperature_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and parse each distinct date string in the temperature readings (null if invalid)."""
    counts = frequency_table(Tables(spark, data_dir).daily_temperature, "date")
    return counts.withColumn("day", parse_date("date"))


READING_DATES_SQL = """
SELECT date, count(*) AS n,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(date AS DATE) END AS day
FROM daily_temperature GROUP BY date
"""


def wind_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and day from each wind record's timestamp."""
    return Tables(spark, data_dir).winds.select(*_VISIT).withColumns(date_parts(TIME))


DATED_VISITS_SQL = f"""
SELECT {_VISIT_SQL}, year(date_time_max_wind)::INT AS year,
    month(date_time_max_wind)::INT AS month, day(date_time_max_wind)::INT AS day
FROM storm_winds
"""


def winds_in_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each wind record's speed to knots."""
    return Tables(spark, data_dir).winds.select(
        *_VISIT, convert_units("vmax_sust").alias(KNOTS)
    )


WINDS_IN_KNOTS_SQL = (
    f"SELECT {_VISIT_SQL}, {_KNOTS_SQL} AS vmax_sust_knots FROM storm_winds"
)


def wind_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wind record's speed in knots and its cyclone category."""
    return winds_in_knots(spark, data_dir).withColumn(CATEGORY, classify_bands(KNOTS))


WIND_CATEGORIES_SQL = f"""
SELECT *, CASE WHEN vmax_sust_knots >= 64 THEN 'Typhoon / Super Typhoon'
    WHEN vmax_sust_knots >= 34 THEN 'Tropical Storm / Severe Tropical Storm'
    ELSE 'Below Tropical Storm' END AS cyclone_category
FROM ({WINDS_IN_KNOTS_SQL})
"""


def wind_exposure_flags(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Flag the study's wind records whose category counts as exposure."""
    exposure_flag = membership_flag(CATEGORY, EXPOSED_CATEGORIES).alias(EXPOSED)
    return (
        Study(spark, data_dir, years).classified_winds().select(*_VISIT, exposure_flag)
    )


FLAGGED_VISITS_SQL = f"""{DERIVED_TABLES_SQL}
SELECT {_VISIT_SQL}, coalesce(vmax_sust_knots >= 34, false)::INT AS cyclone_exposure FROM winds
"""


def short_category_labels(
    spark: SparkSession, data_dir: str, years: range = STUDY_YEARS
) -> DataFrame:
    """Label the study's wind records, shortening the two long category names for chart legends."""
    short_label = recode_values(
        CATEGORY, {CATEGORIES[1]: "Tropical Storm", CATEGORIES[2]: "Typhoon"}
    )
    return (
        Study(spark, data_dir, years)
        .classified_winds()
        .select(*_VISIT, short_label.alias("label"))
    )


SHORT_CATEGORY_LABELS_SQL = f"""{DERIVED_TABLES_SQL}
SELECT {_VISIT_SQL}, split_part(cyclone_category, ' / ', 1) AS label FROM winds
"""


def normalised_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw area code with its row count and normalised lookup key."""
    return frequency_table(Tables(spark, data_dir).deaths, "adm2").withColumn(
        CODE, strip_prefix("adm2")
    )


BARE_CODES_SQL = """
SELECT adm2, count(*) AS n,
    CASE WHEN starts_with(adm2, 'PH') THEN substr(adm2, 3) ELSE adm2 END AS correspondence_code
FROM death_counts GROUP BY adm2
"""


def area_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's name for display, falling back to its former names and then its code."""
    display_name = coalesce("name", "old_names", "area_code").alias("display_name")
    return Tables(spark, data_dir).read("area_codes").select("area_code", display_name)


AREA_DISPLAY_NAMES_SQL = """
SELECT area_code, coalesce(name, old_names, area_code) AS display_name FROM area_codes
"""


def labelled_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum deaths per calendar month and add the month name as a chart axis label."""
    totals = unit_totals(Tables(spark, data_dir).deaths, "month")
    return totals.withColumn("month_label", month_label("month"))


LABELLED_MONTH_TOTALS_SQL = """
SELECT month, coalesce(sum(deaths), 0)::BIGINT AS total_deaths,
    CASE WHEN month BETWEEN 1 AND 12 THEN strftime(make_date(2000, month, 1), '%b') END
        AS month_label
FROM death_counts GROUP BY month
"""


def labelled_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum deaths per region and add a chart label formatted with thousands separators."""
    totals = unit_totals(Tables(spark, data_dir).deaths, "region")
    return totals.withColumn("total_label", format_thousands("total_deaths"))


LABELLED_REGION_TOTALS_SQL = """
SELECT region, coalesce(sum(deaths), 0)::BIGINT AS total_deaths,
    format('{:,}', total_deaths) AS total_label
FROM death_counts GROUP BY region
"""
