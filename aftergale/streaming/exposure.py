"""Streaming jobs for wind exposure records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aftergale.functions.aggregates import strict_aggregate
from aftergale.functions.columns import explode_literals, flag
from aftergale.functions.wind import convert_units
from aftergale.operators.exposure import (
    EXPOSED,
    KNOTS,
    clean_exposure,
    trailing_exposure,
)
from aftergale.operators.joins import KeyCountsProvider, join_on_keys
from aftergale.operators.tables import union_by_name
from aftergale.storage.scratch import staged
from aftergale.storage.versioned import Change, VersionedTable
from aftergale.streaming.sinks import (
    StreamJob,
    append_to_files,
    apply_updates,
    aggregate_with_new_flag,
)
from aftergale.study import (
    CATEGORY_LIMITS,
    STORM_KNOTS,
    STUDY_YEARS,
    UNIT,
    UNIT_MONTH_KEYS,
)

_ALERTS_SCHEMA = "storm_id string, adm2_id string, threshold_knots int"
_MONTHLY_EXPOSURE_SCHEMA = """adm2_merge_key string, year int, month int, cyclone_exposure int,
    max_wind_knots double, storm_count bigint,
    cyclone_exposure_1month int, cyclone_exposure_3month int"""


def clean_exposure_job(
    winds: DataFrame,
    boundaries: DataFrame,
    path: str,
    years: range = STUDY_YEARS,
    wind_key_counts: KeyCountsProvider | None = None,
) -> StreamJob:
    """Build a job that cleans incoming records, adds join keys and appends them to ``path``."""
    return append_to_files(
        clean_exposure(winds, boundaries, years, wind_key_counts), path
    )


def alerts_job(winds: DataFrame, path: str) -> StreamJob:
    """Build a job that appends one alert per storm, unit and wind category threshold reached."""
    table = VersionedTable(winds.sparkSession, path, _ALERTS_SCHEMA)
    exceedances = (
        winds.dropna(subset=["storm_id", "adm2_id"])
        .withColumn("threshold_knots", explode_literals(CATEGORY_LIMITS))
        .filter(convert_units("vmax_sust") >= col("threshold_knots"))
    )
    alerts = aggregate_with_new_flag(exceedances, table.schema.names).filter("is_new")
    return apply_updates(alerts, table, table.append)


def monthly_exposure_job(
    winds: DataFrame,
    boundaries: DataFrame,
    path: str,
    years: range = STUDY_YEARS,
    wind_key_counts: KeyCountsProvider | None = None,
) -> StreamJob:
    """Build a job that upserts exposure, peak wind, storm count and trailing flags per unit-month.

    Streaming state is keyed by unit-month and storm, so each storm is counted once without storing
    a set of storm IDs per month.
    """
    table = VersionedTable(winds.sparkSession, path, _MONTHLY_EXPOSURE_SCHEMA, UNIT)
    visits = aggregate_with_new_flag(
        clean_exposure(winds, boundaries, years, wind_key_counts),
        (*UNIT_MONTH_KEYS, "storm_id"),
        flag(F.max(KNOTS) >= STORM_KNOTS).alias(EXPOSED),
        strict_aggregate(F.max, KNOTS).alias("max_wind_knots"),
    )
    return apply_updates(visits, table, partial(_upsert_monthly_exposure, table))


def _upsert_monthly_exposure(
    table: VersionedTable, visits: DataFrame, change: Change
) -> None:
    """Merge per-storm updates into monthly rows and recompute trailing flags for affected units."""
    bucket_rows = table.read(table.histories_of(visits))
    history = join_on_keys(
        bucket_rows, visits.select(UNIT).distinct(), [UNIT], "left_semi"
    )
    increments = visits.withColumn("storm_count", flag(col("is_new")))
    monthly = (
        union_by_name(history, increments)
        .groupBy(*UNIT_MONTH_KEYS)
        .agg(
            F.max(EXPOSED).alias(EXPOSED),
            strict_aggregate(F.max, "max_wind_knots").alias("max_wind_knots"),
            F.sum("storm_count").alias("storm_count"),
        )
    )
    updates = join_on_keys(
        trailing_exposure(monthly), history, table.schema.names, "left_anti"
    )
    with staged(updates) as staged_updates:
        table.upsert(staged_updates, UNIT_MONTH_KEYS, change)
