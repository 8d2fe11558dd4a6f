"""Streaming job for daily temperature readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from aftergale.operators.temperature import SERIES, monthly_mean, filter_file_years
from aftergale.streaming.sinks import StreamJob, upsert_to_table
from aftergale.study import STUDY_YEARS


def monthly_temperature_job(
    daily: DataFrame, path: str, years: Sequence[int] = STUDY_YEARS
) -> StreamJob:
    """Build a job that upserts monthly means per series ID, pooled over the files for ``years``."""
    means = monthly_mean(filter_file_years(daily, years)).filter(isnotnull("year"))
    return upsert_to_table(means, path, (SERIES, "year", "month"))
