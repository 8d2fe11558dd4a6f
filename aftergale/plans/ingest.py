"""Ingest raw supplier files into typed tables and report unreadable input.

``files`` has one row per file and comes from a stored table or from ``read_files``. Decoded data
is written once by ``materialise``, and both the records and the reports are read from that output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import StructType

from aftergale.errors import InputError
from aftergale.functions.dates import parse_strict_timestamp, parse_timestamp
from aftergale.operators.tables import literal_table
from aftergale.operators.temperature import filter_file_years
from aftergale.plans.context import Results
from aftergale.sources import schemas
from aftergale.sources.cells import TimestampParser
from aftergale.sources.csv_files import ingest_csv, get_csv_statuses
from aftergale.sources.csv_tables import scan_csv
from aftergale.sources.files import (
    Materialiser,
    read_files,
    get_rejected_files,
    require_readable,
)
from aftergale.sources.geojson import ingest_geojson, read_geojson
from aftergale.sources.rds import ingest_rds, get_rds_statuses
from aftergale.sources.workbook import ingest_workbook
from aftergale.sources.yearly import (
    audit_years,
    get_rejected_years,
    exclude_rejected_folders,
    read_yearly_files,
)
from aftergale.storage import filesystem
from aftergale.storage.parquet import overwrite_tables_atomically
from aftergale.storage.scratch import stage
from aftergale.study import DEFAULT_ALIASES, DEFAULT_OVERRIDES, STUDY_YEARS


def ingest_winds(
    files: DataFrame,
    results: Results,
    materialise: Materialiser = stage,
    schema: StructType = schemas.WIND_FILE,
    timestamp_parser: TimestampParser = parse_strict_timestamp,
) -> DataFrame:
    """Parse wind CSV files and report malformed records."""
    records = materialise(ingest_csv(files, schema, timestamp_parser))
    malformed = records.filter(isnotnull("problem"))
    results.report(
        "flawed_wind_records",
        malformed.select("file_name", "record_position", "problem"),
    )
    return records.drop("record_position", "problem")


def ingest_deaths(
    files: DataFrame, results: Results, materialise: Materialiser = stage
) -> DataFrame:
    """Decode death count RDS files and report each rejected file with the reason."""
    records, statuses = ingest_rds(files, schemas.DEATH_FILE, materialise)
    results.report("rejected_death_files", get_rejected_files(statuses))
    return records


def validate_file_statuses(statuses: DataFrame, source: str, results: Results) -> None:
    """Report a source's rejected files and fail the job if every file was rejected."""
    results.report(f"rejected_{source}_files", get_rejected_files(statuses))
    require_readable(statuses, source)


def ingest_register(files: DataFrame) -> DataFrame:
    """Read the area register from ten-column workbooks."""
    return ingest_workbook(files, schemas.AREA_CODES).select(*schemas.AREA_CODES.names)


def ingest_boundaries(
    files: DataFrame, results: Results, materialise: Materialiser = stage
) -> DataFrame:
    """Parse features from GeoJSON files and report unreadable files."""
    features, statuses = ingest_geojson(files, keep=materialise)
    results.report("unreadable_boundary_files", get_rejected_files(statuses))
    return features


def audit_temperature_files(
    files: DataFrame, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """Return the temperature file status for each directory and each of ``years``."""
    statuses = get_rds_statuses(
        filter_file_years(files, years), schemas.TEMPERATURE_FILE
    )
    return audit_years(files, statuses, years, schemas.TEMPERATURE_FILE.names)


def ingest_temperatures(
    files: DataFrame, results: Results, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """Union the yearly files of directories that cover all ``years``, and report the others."""
    records, statuses = ingest_rds(
        filter_file_years(files, years), schemas.TEMPERATURE_FILE
    )
    audit = audit_years(files, statuses, years, schemas.TEMPERATURE_FILE.names)
    rejected = results.report("refused_temperature_folders", get_rejected_years(audit))
    return exclude_rejected_folders(records, rejected).drop("file_name")


@dataclass(frozen=True)
class RawSources:
    """Paths to the raw files. Each is optional and may be a file, directory or glob pattern.

    ``temperature`` must contain ``{year}``. ``overrides`` and ``aliases`` are CSV files with the
    same columns as their target tables.
    """

    deaths: str | None = None
    winds: str | None = None
    register: str | None = None
    boundaries: str | None = None
    temperature: str | None = None
    overrides: str | None = None
    aliases: str | None = None


def import_sources(
    sources: RawSources, results: Results, years: Sequence[int] = STUDY_YEARS
) -> None:
    """Overwrite the input tables for the given sources in the directory that downstream jobs read.

    All tables are written before any is replaced, and the import fails if a source has no readable
    file. Missing override and alias tables are initialised with the study defaults.
    """
    spark, tables = results.spark, {}
    if sources.deaths:
        files = _files(spark, sources.deaths)
        tables["death_counts"], statuses = ingest_rds(files, schemas.FULL_DEATH_FILE)
        validate_file_statuses(statuses, "death", results)
    if sources.winds:
        files = _files(spark, sources.winds)
        schema = schemas.FULL_WIND_FILE
        validate_file_statuses(get_csv_statuses(files, schema), "wind", results)
        tables["storm_winds"] = ingest_winds(
            files, results, stage, schema, parse_timestamp
        )
    if sources.register:
        tables["area_codes"] = stage(ingest_register(_files(spark, sources.register)))
    if sources.boundaries:
        _require_files(spark, sources.boundaries)
        tables["boundaries"], statuses = read_geojson(spark, sources.boundaries)
        validate_file_statuses(statuses, "boundary", results)
    if sources.temperature:
        readings = ingest_temperatures(
            read_yearly_files(spark, sources.temperature, years), results, years
        )
        if readings.isEmpty():
            raise InputError(
                f"no folder of {sources.temperature} has a readable file for every year"
            )
        tables["daily_temperature"] = readings
    for name, path, default in (
        ("name_overrides", sources.overrides, DEFAULT_OVERRIDES),
        ("name_aliases", sources.aliases, DEFAULT_ALIASES),
    ):
        if path:
            tables[name] = stage(scan_csv(spark, path, schemas.TABLES[name]))
        elif not filesystem.exists(spark, results.path(f"{name}.parquet")):
            tables[name] = literal_table(spark, default.items(), schemas.TABLES[name])
    overwrite_tables_atomically(
        {
            results.path(f"{name}.parquet"): _conform_to_schema(name, df)
            for name, df in tables.items()
        }
    )


def _files(spark: SparkSession, paths: str) -> DataFrame:
    _require_files(spark, paths)
    return read_files(spark, paths)


def _require_files(spark: SparkSession, paths: str) -> None:
    if read_files(spark, paths).select("file_name").isEmpty():
        raise InputError(f"no files at {paths}, or only empty ones")


def _conform_to_schema(table_name: str, df: DataFrame) -> DataFrame:
    """Select and cast the table's declared columns, filling missing columns with nulls."""
    schema = schemas.TABLES[table_name]
    padded = df.withColumns(
        dict.fromkeys(set(schema.names) - set(df.columns), lit(None))
    )
    return padded.select(*(col(field.name).cast(field.dataType) for field in schema))
