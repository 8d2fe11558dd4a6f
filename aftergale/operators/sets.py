"""Set operations on a key column of two DataFrames, using null-safe equality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from aftergale.operators.tables import union_by_name

BOTH = "both"
SIDES = ("left_only", "right_only")


def compare_keys(
    left: DataFrame, right: DataFrame, on: str, sides: tuple[str, str] = SIDES
) -> DataFrame:
    """Return each distinct value of ``on``, with ``side`` set to 'both' or one of ``sides``.

    A single aggregation computes the intersection and both differences.
    """
    tagged = union_by_name(
        left.select(on, lit(True).alias("_left")),
        right.select(on, lit(False).alias("_left")),
    )
    side = (
        when(bool_and("_left"), sides[0])
        .when(bool_or("_left"), BOTH)
        .otherwise(sides[1])
    )
    return tagged.groupBy(on).agg(side.alias("side"))


def common_keys(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Return the distinct values of ``on`` present in both DataFrames."""
    return compare_keys(left, right, on).filter(col("side") == BOTH).select(on)


def exclusive_keys(
    left: DataFrame, right: DataFrame, on: str, sides: tuple[str, str] = SIDES
) -> DataFrame:
    """Return the distinct values of ``on`` present in only one DataFrame, labelled by ``side``."""
    return compare_keys(left, right, on, sides).filter(col("side") != BOTH)
