"""Helpers for creating, filtering, filling, unioning and repartitioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aftergale.functions.dates import utc_time, year_start
from aftergale.functions.missing import is_missing
from aftergale.study import STUDY_YEARS


def literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so scans need no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def filter_years(df: DataFrame, time_col: str, years: range = STUDY_YEARS) -> DataFrame:
    """Keep rows whose UTC timestamp falls within ``years``, dropping null timestamps.

    Filters on a timestamp range rather than the extracted year to allow predicate pushdown.
    """
    timestamp = utc_time(df.schema[time_col])
    return df.where(
        (timestamp >= year_start(years[0])) & (timestamp < year_start(years[-1] + 1))
    )


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is null or NaN."""
    return df.where(is_missing(df.schema[column]))


def fill_missing(
    df: DataFrame, columns: Sequence[str], value: float | str = 0
) -> DataFrame:
    """Replace null and NaN in ``columns`` with a constant, preserving column types."""
    return df.fillna(value, subset=list(columns))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending ``label_col`` to identify each row's source."""
    return union_by_name(
        *(df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame ahead of a fan-out or compute-heavy step.

    Adaptive query execution sizes partitions by their input and would coalesce these into a few.
    The count is one above the session default so Spark does not remove the shuffle as redundant.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession) + 1, *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
