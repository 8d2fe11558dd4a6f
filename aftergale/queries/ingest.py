"""Queries that decode tables of raw files and export tables as CSV."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aftergale.plans import ingest
from aftergale.plans.context import Results
from aftergale.sources import schemas
from aftergale.sources.csv_files import infer_column_types
from aftergale.sources.csv_tables import scan_csv, overwrite_csv
from aftergale.sources.files import KIND
from aftergale.sources.rds import ingest_rds
from aftergale.sources.tables import Tables
from aftergale.study import STUDY_YEARS


def wind_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw wind CSV files into one typed table and report malformed records."""
    files = Tables(spark, data_dir).read("wind_files")
    results = Results(spark, output_dir)
    return ingest.ingest_winds(
        files, results, partial(results.store, "delivered_winds")
    )


def csv_type_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each raw CSV file to show schema mismatches between files."""
    return infer_column_types(Tables(spark, data_dir).read("wind_files"))


def death_rds_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the raw death count RDS files and report rejected files."""
    files = Tables(spark, data_dir).read("death_files")
    results = Results(spark, output_dir)
    return ingest.ingest_deaths(
        files, results, partial(results.store, "delivered_deaths", by=KIND)
    )


def boundary_geojson_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw GeoJSON files into one row per feature and report unreadable files."""
    files = Tables(spark, data_dir).read("boundary_files")
    results = Results(spark, output_dir)
    materialise = partial(results.store, "delivered_boundaries", by=KIND)
    return ingest.ingest_boundaries(files, results, materialise)


def yearly_temperature_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = STUDY_YEARS,
) -> DataFrame:
    """Union each supplier's yearly temperature files, rejecting and reporting incomplete sets."""
    files = Tables(spark, data_dir).read("temperature_files")
    results = Results(spark, output_dir)
    return results.store(
        "delivered_readings", ingest.ingest_temperatures(files, results, years)
    )


def yearly_file_audit(
    spark: SparkSession, data_dir: str, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """Check that every set of yearly temperature files is complete, readable and well formed."""
    return ingest.audit_temperature_files(
        Tables(spark, data_dir).read("temperature_files"), years
    )


def all_delivered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every readable temperature file to recover readings from incomplete sets."""
    files = Tables(spark, data_dir).read("temperature_files")
    return ingest_rds(files, schemas.TEMPERATURE_FILE).records


def code_list_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the area register as CSV and read it back with a generic CSV reader."""
    path = Results(spark, output_dir).path("area_codes")
    overwrite_csv(Tables(spark, data_dir).read("area_codes"), path)
    return scan_csv(spark, path, schemas.AREA_CODES)


CODE_LIST_CSV_EXPORT_SQL = """
SELECT * EXCLUDE (status), status FROM (
    SELECT nullif(nullif(trim(COLUMNS(* EXCLUDE (population_2020)), ' ' || chr(9)), ''), 'NA'),
        if(isnan(population_2020), NULL, population_2020) AS population_2020
    FROM area_codes
)
"""


def wind_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw wind records as CSV and return them as stored."""
    return Results(spark, output_dir).export_csv(
        "storm_winds", Tables(spark, data_dir).winds
    )


WIND_CSV_EXPORT_SQL = """
SELECT * REPLACE (if(isnan(vmax_sust), NULL, vmax_sust) AS vmax_sust) FROM storm_winds
"""
