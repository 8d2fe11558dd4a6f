"""Readers and audits for datasets delivered as one file per year."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    size,
    when,
)

from aftergale.errors import InputError
from aftergale.functions.columns import explode_literals
from aftergale.operators.joins import join_on_keys
from aftergale.operators.tables import union_by_name
from aftergale.sources.files import read_files
from aftergale.storage import filesystem

YEAR_PLACEHOLDER = "{year}"


def scan_yearly(
    spark: SparkSession,
    template: str,
    years: Sequence[int],
    reader: Callable[[str], DataFrame],
) -> DataFrame:
    """Read the path ``template`` for each ``{year}`` and union the results by column name.

    Adds a ``file_year`` column. Raises ``InputError`` if any year has no file.
    """
    paths = {year: template.replace(YEAR_PLACEHOLDER, str(year)) for year in years}
    missing = [
        year for year, path in paths.items() if not filesystem.matches_any(spark, path)
    ]
    if missing:
        raise InputError(f"{template} has no file for the years {missing}")
    return union_by_name(
        *(
            reader(path).withColumn("file_year", lit(year))
            for year, path in paths.items()
        )
    )


def read_yearly_files(
    spark: SparkSession, pattern: str, years: Sequence[int]
) -> DataFrame:
    """Read the files matching a glob such as ``raw/*/daily_{year}.rds`` for any of ``years``.

    Adds ``file_year`` and ``folder``, the parent of the path segment that contains the year.
    """
    if YEAR_PLACEHOLDER not in pattern:
        raise InputError(f"the pattern {pattern} must contain {YEAR_PLACEHOLDER}")
    suffix = pattern[pattern.rfind("/", 0, pattern.index(YEAR_PLACEHOLDER)) + 1 :]
    wildcards = {YEAR_PLACEHOLDER: r"(\d{4})", "*": "[^/]*", "?": "[^/]"}
    tokens = re.split(r"(\{year\}|\*|\?)", suffix)
    regex = rf"\A(.*)/{''.join(wildcards.get(token, re.escape(token)) for token in tokens)}\z"
    years_glob = "{" + ",".join(map(str, years)) + "}"
    return read_files(spark, pattern.replace(YEAR_PLACEHOLDER, years_glob)).select(
        "file_name",
        regexp_extract("file_name", regex, 1).alias("folder"),
        regexp_extract("file_name", regex, 2).try_cast("int").alias("file_year"),
        "content",
    )


def require_years(df: DataFrame, years: Sequence[int]) -> None:
    """Raise ``InputError`` listing any ``years`` missing from the ``file_year`` column."""
    years_df = (
        df.filter(col("file_year").isin(list(years))).select("file_year").distinct()
    )
    missing = sorted(set(years) - {row.file_year for row in years_df.collect()})
    if missing:
        raise InputError(f"there is no input for the years {missing}")


def audit_years(
    files: DataFrame,
    statuses: DataFrame,
    years: Sequence[int],
    expected_columns: Sequence[str],
) -> DataFrame:
    """Classify each folder and year as 'absent', 'unreadable', 'columns_missing' or 'ok'.

    Folders are taken from ``files``. ``statuses`` holds the file decoding results for ``years``.
    """
    folders = files.select("folder").distinct()
    folder_years = folders.withColumn("file_year", explode_literals(years))
    missing_columns = array_except(lit(list(expected_columns)), "column_names")
    status = (
        when(isnotnull("problem"), "unreadable")
        .when(isnull("row_count"), "absent")
        .when(size(missing_columns) > 0, "columns_missing")
        .otherwise("ok")
    )
    return folder_years.join(statuses, ["folder", "file_year"], "left").select(
        "folder",
        "file_year",
        status.alias("status"),
        "row_count",
        array_join("column_names", ",").alias("column_names"),
    )


def get_rejected_years(audit: DataFrame) -> DataFrame:
    """Return an audit's absent and unreadable years, each of which invalidates its folder."""
    rejected = audit.filter(col("status").isin("absent", "unreadable"))
    return rejected.select("folder", "file_year", "status")


def exclude_rejected_folders(records: DataFrame, rejected: DataFrame) -> DataFrame:
    """Filter out records whose folder appears in ``rejected``."""
    return join_on_keys(
        records, rejected.select("folder").distinct(), ["folder"], "left_anti"
    )
