"""Deterministic sums and means of doubles, independent of row order and partitioning.

Each double is split into four digits in base 2**18 and an exponent in that base, called its *band*.
Spark's standard partial aggregation sums each band's digits as integers, so no precision is lost,
whether a value is 1e-300 or 1e300. Each group's result is rounded once, to the nearest double.
Groups with equal exact sums or means therefore compare equal, and sums match ``math.fsum``.

Nulls and NaNs are skipped. Infinities propagate as they do in floating-point arithmetic.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_size,
    call_function,
    coalesce,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    log2,
    map_from_entries,
    raise_error,
    sequence,
    shiftright,
    signum,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from aftergale.functions.columns import ColumnOrName, as_column
from aftergale.functions.missing import nan_to_null

DIGIT_BITS = 18
BASE = 1 << DIGIT_BITS
# Maximum values per group (about 17 trillion) before a digit sum could overflow.
MAX_VALUES = 1 << (62 - DIGIT_BITS)

_DIGIT_COLUMNS = tuple(f"_digit_{place}" for place in range(4))
_PARTIAL_SUM_COLUMNS = (*_DIGIT_COLUMNS, "_infinite", "_values")
# A count fits in three digits, so sums need that many extra high digits and quotients low digits.
_COUNT_DIGITS = 3


def exact_total(
    df: DataFrame,
    keys: Sequence[str],
    number: ColumnOrName,
    name: str,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sum ``number`` exactly per group as ``name`` (0 if no values), with any regular ``sums``."""
    groups = _collect_bands(
        exact_partial_sums(df, keys, number, sums), keys, sums or ()
    )
    return _divide_and_round(groups, lit(1), name).drop("_values")


def exact_mean(
    df: DataFrame, keys: Sequence[str], number: ColumnOrName, name: str
) -> DataFrame:
    """Compute the exact mean of ``number`` per group as ``name`` (null if no values)."""
    return _finalise_mean(exact_partial_sums(df, keys, number), keys, name)


def exact_partial_sums(
    df: DataFrame,
    keys: Sequence[str],
    number: ColumnOrName,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the unrounded sum of ``number`` and any regular ``sums`` per group and band.

    The result can be persisted, unioned with others and rolled up by ``mean_from_partial_sums``.
    """
    value = F.col("_value")
    scaled = F.col("_scaled")
    fraction = F.col("_fraction")
    band = when(F.abs(value) < inf, floor(log2(F.abs(value)) / DIGIT_BITS))
    int_part = scaled.cast("bigint")
    # Three digits hold any fractional part, even if rounding in log2 selects the next band up.
    decomposed = (
        df.withColumn("_value", nan_to_null(as_column(number).cast("double")))
        .withColumn("_band", band)
        .withColumn("_scaled", _shift_places(value, -F.col("_band")))
        .withColumn("_fraction", ((scaled - int_part) * float(BASE**3)).cast("bigint"))
    )
    digits = (
        int_part,
        _carry(_carry(fraction)),
        _lowest_digit(_carry(fraction)),
        _lowest_digit(fraction),
    )
    return decomposed.groupBy(*keys, "_band").agg(
        *(column.alias(name) for name, column in (sums or {}).items()),
        *(
            F.sum(digit).alias(name)
            for name, digit in zip(_DIGIT_COLUMNS, digits, strict=True)
        ),
        F.sum(when(F.abs(value) == inf, value)).alias("_infinite"),
        count(value).alias("_values"),
    )


def mean_from_partial_sums(
    partials: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Roll up finer-grained ``exact_partial_sums`` output to the ``exact_mean`` by ``keys``."""
    merged = partials.groupBy(*keys, "_band").agg(
        *(F.sum(col).alias(col) for col in _PARTIAL_SUM_COLUMNS)
    )
    return _finalise_mean(merged, keys, name)


def _finalise_mean(partials: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    means = _divide_and_round(
        _collect_bands(partials, keys, ()), F.col("_values"), name
    )
    return means.withColumn(name, when(F.col("_values") > 0, F.col(name))).drop(
        "_values"
    )


def _collect_bands(
    partials: DataFrame, keys: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per group, with a map from band to digit sums (at most 117 entries)."""
    entry = when(isnotnull("_band"), struct("_band", array(*_DIGIT_COLUMNS)))
    return partials.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in (*sums, "_values", "_infinite")),
        map_from_entries(collect_list(entry)).alias("_bands"),
        (F.min("_band") - 2 * (len(_DIGIT_COLUMNS) - 1) - _COUNT_DIGITS).alias(
            "_lowest"
        ),
        (F.max("_band") + _COUNT_DIGITS).alias("_highest"),
    )


def _divide_and_round(groups: DataFrame, divisor: Column, name: str) -> DataFrame:
    """Sum each group's bands, apply long division by ``divisor`` and round the quotient."""
    sign = F.col("_sign")
    final_carry = aggregate(
        "_sums", _bigint_literal(0), lambda carry, x: _carry(carry + x)
    )
    with_quotient = (
        groups.withColumn("_sums", transform(sequence("_lowest", "_highest"), _sum_at))
        .withColumn("_sign", when(final_carry < 0, -1).otherwise(1))
        .withColumn(
            "_quotient", _long_divide(_propagate_carries(F.col("_sums"), sign), divisor)
        )
    )
    finite_result = sign * _nearest_double(F.col("_quotient"), F.col("_lowest"))
    size_check = when(
        F.col("_values") > MAX_VALUES, raise_error("too many values in one sum")
    )
    output_columns = groups.drop("_infinite", "_bands", "_lowest", "_highest").columns
    rounded = size_check.otherwise(coalesce("_infinite", finite_result, lit(0.0)))
    # Predicate pushdown on a plain column would duplicate the long division for every digit
    # reference. Filters can't be pushed below a generator, so explode evaluates each group once.
    return with_quotient.select(*output_columns, explode(array(rounded)).alias(name))


def _sum_at(place: Column) -> Column:
    terms = (
        try_element_at("_bands", place + index)[index]
        for index in range(len(_DIGIT_COLUMNS))
    )
    return reduce(operator.add, (coalesce(term, _bigint_literal(0)) for term in terms))


def _propagate_carries(sums: Column, sign: Column) -> Column:
    """Convert little-endian digit sums to the big-endian digits of the absolute value."""

    def step(acc: Column, digit_sum: Column) -> Column:
        value = sign * digit_sum + acc["rest"]
        return _digit_accumulator(
            concat(array(_lowest_digit(value)), acc["digits"]), _carry(value)
        )

    return aggregate(sums, _digit_accumulator(array(), _bigint_literal(0)), step)[
        "digits"
    ]


def _long_divide(digits: Column, divisor: Column) -> Column:
    """Return the quotient's ``digits``, without leading zeros, and the remainder as ``rest``."""

    def step(acc: Column, digit: Column) -> Column:
        value = acc["rest"] * BASE + digit
        appended = concat(acc["digits"], array(call_function("div", value, divisor)))
        is_leading_zero = (value < divisor) & (size(acc["digits"]) == 0)
        return _digit_accumulator(
            when(is_leading_zero, acc["digits"]).otherwise(appended), value % divisor
        )

    return aggregate(digits, _digit_accumulator(array(), _bigint_literal(0)), step)


def _nearest_double(quotient: Column, lowest_place: Column) -> Column:
    """Round the quotient to the nearest double, or return null if it is 0.

    Both halves are exact as doubles, so adding them is the only rounding step. Anything non-zero
    below the four leading digits adds half a unit, acting as a sticky bit to break false ties.
    """
    digits = quotient["digits"]
    high, low = (
        get(digits, start) * float(BASE) + get(digits, start + 1) for start in (0, 2)
    )
    sticky = greatest(
        array_max(F.slice(digits, 5, array_size(digits))), quotient["rest"]
    )
    significand = high * float(BASE**2) + (low + signum(sticky) / 2)
    return _shift_places(significand, lowest_place + array_size(digits) - 4)


def _shift_places(value: Column, places: Column) -> Column:
    """Compute ``value * BASE**places`` in two steps, as the factor may not fit in a double."""
    sqrt_factor = F.pow(2.0 ** (DIGIT_BITS // 2), places)
    return value * sqrt_factor * sqrt_factor


def _digit_accumulator(digits: Column, remainder: Column) -> Column:
    return struct(digits, remainder).cast("struct<digits: array<bigint>, rest: bigint>")


def _bigint_literal(number: int) -> Column:
    return lit(number).cast("bigint")


def _carry(value: Column) -> Column:
    return shiftright(value, DIGIT_BITS)


def _lowest_digit(value: Column) -> Column:
    return value.bitwiseAND(BASE - 1)
