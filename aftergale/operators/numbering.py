"""Distributed row numbering, with helpers that pack arbitrary columns into a struct."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from aftergale.functions.columns import exact_column
from aftergale.storage.scratch import stage


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*map(exact_column, df.columns)).alias("row")


def unpack_row(df: DataFrame, extra_cols: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("row").getField(name).alias(name) for name in field_names),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def sort_into_partitions(
    df: DataFrame, *sort_cols: Column, count: int | None = None
) -> DataFrame:
    """Range-partition and sort ascending, nulls first, returning each ``row`` and its ``part`` ID.

    Ties are broken by input partition ID, so heavily repeated keys are distributed across tasks.
    ``count`` is the number of partitions; if omitted, Spark chooses it.
    """
    keys = [
        key.alias(f"key_{n}")
        for n, key in enumerate([*sort_cols, spark_partition_id()])
    ]
    keyed = df.select(pack_row(df), *keys)
    key_names = keyed.columns[1:]
    partitioned = (
        keyed.repartitionByRange(count, *key_names)
        if count
        else keyed.repartitionByRange(*key_names)
    )
    return partitioned.sortWithinPartitions(key_names).select(
        "row", spark_partition_id().alias("part")
    )


def with_partition_offsets(df: DataFrame, amount: Column) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over all preceding partitions of a staged DataFrame.

    The running sum and the broadcast hold only one row per shuffle partition.
    """
    totals = df.groupBy("part").agg(F.sum(amount).alias("total"))
    offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    return df.join(broadcast(totals.select("part", offset.alias("before"))), "part")


def number_rows(df: DataFrame, *sort_cols: Column) -> DataFrame:
    """Return each ``row`` with a consecutive zero-based ``number`` in sort order.

    Avoids a single-partition sort. The sorted partitions are materialised before they are
    counted, so the numbering is stable after executor loss.
    """
    # The low 33 bits of monotonically_increasing_id hold the row index within the partition.
    local_index = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    staged = stage(
        sort_into_partitions(df, *sort_cols).withColumn("place", local_index)
    )
    global_index = col("before") + col("place")
    return with_partition_offsets(staged, lit(1)).select(
        "row", global_index.alias("number")
    )
