"""Sorting and ranking. Missing values always sort last."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    date_format,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    StructField,
    TimestampType,
)

from aftergale.functions.columns import exact_column
from aftergale.functions.missing import is_missing
from aftergale.operators.exact_sums import exact_mean
from aftergale.operators.joins import join_on_keys
from aftergale.operators.numbering import number_rows, unpack_row

# Maximum k for which the top values are inlined in the plan and searched for each retained row.
LISTED_RANKS = 256

# Up to this rank threshold, Spark applies the per-group limit in each task before the shuffle.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def sort_rows(df: DataFrame, *keys: str, descending: Collection[str] = ()) -> DataFrame:
    """Sort by ``keys``, each ascending unless listed in ``descending``."""
    directions = {
        key: desc_nulls_last if key in descending else asc_nulls_last for key in keys
    }
    return df.orderBy(
        *(
            direction(_null_if_missing(df.schema[key]))
            for key, direction in directions.items()
        )
    )


def top_k_with_ties(
    df: DataFrame,
    measure: str,
    k: int = 10,
    within: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group by ``measure`` with their ranks, including ties.

    The first scan finds the ``k`` highest values, with each task emitting at most ``k``. The k-th
    value is pushed down as a filter on the second scan, which can skip most of a stored table.
    Without groups there is no shuffle, regardless of the number of ties. With groups, or when ``k``
    exceeds ``LISTED_RANKS``, only the threshold is collected and ranks are assigned by a join.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    field = df.schema[measure]
    if within or k > LISTED_RANKS:
        return _top_k_by_join(df, field, k, within, rank)
    top_k = (
        df.select(_null_if_missing(field).alias("value"))
        .orderBy(desc_nulls_last("value"))
        .limit(k)
    )
    serialised = [
        value
        for (value,) in top_k.select(
            _serialise_losslessly(col("value"), field.dataType)
        ).collect()
    ]
    top_values = [value for value in serialised if value is not None]
    rank_expr = array_position(
        lit(top_values).cast(ArrayType(field.dataType)), _null_if_missing(field)
    )
    candidates = _filter_at_least(
        df, field, top_values[-1] if len(top_values) == k else None
    )
    return candidates.withColumn(
        rank, coalesce(rank_expr, lit(len(top_values) + 1)).cast("int")
    )


def rank_summary(
    summary: DataFrame,
    measure: str,
    k: int = 10,
    within: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Like ``top_k_with_ties``, but single-pass, for aggregates that are expensive to recompute.

    Uses one window. Each task emits only its local top ``k``, and a single task merges them.
    """
    rank_expr = F.rank().over(_descending_window(summary.schema[measure], within))
    return summary.withColumn(rank, rank_expr).filter(col(rank) <= k)


def chart_order(category: str, measure: StructField) -> list[Column]:
    """Return the sort keys for a bar chart: ascending measure, then category."""
    return [
        isnull(_null_if_missing(measure)),
        _null_if_missing(measure),
        isnull(category),
        col(category),
    ]


def number_for_chart(df: DataFrame, category: str, measure: str) -> DataFrame:
    """Add a one-based ``chart_position`` in ``chart_order``, using distributed row numbering."""
    numbered = number_rows(df, *chart_order(category, df.schema[measure]))
    return unpack_row(numbered, {"chart_position": (col("number") + 1).cast("int")})


def order_categories(df: DataFrame, category: str, measure: str) -> DataFrame:
    """Return one row per chart category with its mean measure and ``chart_position``.

    The means are exact, so categories with the same values always tie and are sorted by name.
    """
    return number_for_chart(
        exact_mean(df, [category], measure, measure), category, measure
    )


def _top_k_by_join(
    df: DataFrame, field: StructField, k: int, within: Sequence[str], rank: str
) -> DataFrame:
    """Filter rows by the minimum k-th value across all groups, then join them to their ranks."""
    join_keys = [*within, "_measure"]
    value = col("_measure")

    def get_top_values(input_df: DataFrame) -> DataFrame:
        if k > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
            input_df = _top_k_per_partition(input_df, field, k, within)
        row_number = F.row_number().over(_descending_window(field, within)).alias(rank)
        return input_df.select(
            *within, _null_if_missing(field).alias("_measure"), row_number
        ).filter(col(rank) <= k)

    threshold = when(
        bool_and(isnotnull(value)), _serialise_losslessly(F.min(value), field.dataType)
    )
    candidates = _filter_at_least(
        df, field, get_top_values(df).agg(threshold).first()[0]
    )
    ranks = (
        get_top_values(candidates).groupBy(*join_keys).agg(F.min(rank).alias("_rank"))
    )
    ranked = join_on_keys(
        candidates.withColumn("_measure", _null_if_missing(field)),
        ranks,
        join_keys,
        "inner",
    )
    return ranked.withColumn(rank, col("_rank")).drop("_measure", "_rank")


def _top_k_per_partition(
    df: DataFrame, field: StructField, k: int, within: Sequence[str]
) -> DataFrame:
    """Keep the top ``k`` rows per group and input partition, to avoid skew from large groups."""
    row_number = F.row_number().over(_descending_window(field, [*within, "_task"]))
    numbered = df.withColumn("_task", spark_partition_id()).withColumn(
        "_place", row_number
    )
    return numbered.filter(col("_place") <= k)


def _serialise_losslessly(value: Column, data_type: DataType) -> Column:
    """Serialise a value so that it can be collected to Python and cast back without loss."""
    if isinstance(data_type, TimestampType):
        # Include the UTC offset, as local times are ambiguous when daylight saving time ends.
        return date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX")
    return value if isinstance(data_type, BinaryType) else value.cast("string")


def _filter_at_least(
    df: DataFrame, field: StructField, threshold: str | bytes | None
) -> DataFrame:
    """Keep rows at or above ``threshold`` using a literal comparison, or all rows if it is None."""
    if threshold is None:
        return df
    meets_threshold = exact_column(field.name) >= lit(threshold).cast(field.dataType)
    return df.filter(meets_threshold & ~is_missing(field))


def _descending_window(field: StructField, within: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*within).orderBy(desc_nulls_last(_null_if_missing(field)))


def _null_if_missing(field: StructField) -> Column:
    return when(~is_missing(field), exact_column(field.name))
