"""Aggregate functions with explicit null and NaN handling."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    count_distinct,
    isnotnull,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from aftergale.functions.columns import ColumnOrName
from aftergale.functions.missing import nan_to_null

# A Theta sketch keeps the 2^14 smallest hashes: it is exact up to that cardinality and has a
# standard error of 0.8% above it.
SKETCH_PRECISION = 14


def total(number: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the rows matching ``where``, ignoring null and NaN. Return 0 if no values remain."""
    cleaned = nan_to_null(number)
    return coalesce(F.sum(cleaned if where is None else when(where, cleaned)), lit(0))


def mean(number: ColumnOrName) -> Column:
    """Compute the mean, ignoring null and NaN. Return null if no values remain."""
    return avg(nan_to_null(number))


def strict_aggregate(
    aggregate: Callable[[Column], Column], number: ColumnOrName
) -> Column:
    """Apply ``aggregate``, returning null if any input is null or NaN.

    Strict sums and maxima can safely be re-aggregated.
    """
    cleaned = nan_to_null(number)
    return when(bool_and(isnotnull(cleaned)), aggregate(cleaned))


def distinct_count(*values: ColumnOrName) -> Column:
    """Return the exact count of distinct values or combinations, counting null as a value."""
    return count_distinct(struct(*values))


def distinct_sketch(value: ColumnOrName, where: Column | None = None) -> Column:
    """Build a mergeable Theta sketch of the values, including null, in rows matching ``where``.

    Unlike Spark's HyperLogLog sketch, it does not depend on row order. Values are hashed first
    because the sketch itself ignores nulls and empty strings.
    """
    hashed = xxhash64(value)
    return theta_sketch_agg(
        hashed if where is None else when(where, hashed), SKETCH_PRECISION
    )


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Merge a group's sketches at full precision and estimate the distinct count."""
    return theta_sketch_estimate(theta_union_agg(sketch, SKETCH_PRECISION))
