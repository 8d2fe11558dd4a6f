"""Single-pass column profiling for any DataFrame."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    lit,
    struct,
    theta_sketch_estimate,
)
from pyspark.sql.types import StringType

from aftergale.functions.aggregates import distinct_count, distinct_sketch, total
from aftergale.functions.columns import exact_column
from aftergale.functions.missing import is_missing


def missing_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with the total ``row_count`` and the column's ``missing_count``."""
    row_count = count("*").alias("row_count")
    column_stats = {
        field.name: struct(
            row_count, count_if(is_missing(field)).alias("missing_count")
        )
        for field in df.schema
    }
    return _aggregate_per_column(df, column_stats, "figures").select(
        "column_name", "figures.*"
    )


def missing_count(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Return one row with the count, or total ``weight``, of rows with a null or NaN ``column``."""
    missing_total = total(weight or lit(1), where=is_missing(df.schema[column]))
    return df.agg(missing_total.alias("missing_count"))


def string_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact ``distinct_count`` of each string column, counting null as a value."""
    counts = {name: distinct_count(exact_column(name)) for name in _string_columns(df)}
    return _aggregate_per_column(df, counts, "distinct_count")


def approx_string_cardinality(df: DataFrame) -> DataFrame:
    """Return the ``distinct_estimate`` of each string column; only sketches are shuffled."""
    estimates = {
        name: theta_sketch_estimate(distinct_sketch(exact_column(name)))
        for name in _string_columns(df)
    }
    return _aggregate_per_column(df, estimates, "distinct_estimate")


def _string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def _aggregate_per_column(
    df: DataFrame, aggregates: Mapping[str, Column], output_col: str
) -> DataFrame:
    if not aggregates:
        return df.sparkSession.createDataFrame(
            [], f"column_name string, {output_col} bigint"
        )
    row_structs = [
        struct(lit(name).alias("column_name"), aggregate.alias(output_col))
        for name, aggregate in aggregates.items()
    ]
    return df.agg(array(*row_structs).alias("rows")).select(inline("rows"))
