"""Rates and ratios that handle division by zero, with ANSI mode on or off."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, try_divide, when

from aftergale.functions.columns import ColumnOrName, as_column
from aftergale.study import RATE_BASE

OnZero = Literal["null", "ieee"]


def rate_per(
    count: ColumnOrName,
    population: ColumnOrName,
    per: float = RATE_BASE,
    on_zero: OnZero = "null",
) -> Column:
    """Compute ``count / population * per``.

    Return null if the population is 0 or NaN. With ``on_zero="ieee"``, return infinity or NaN
    instead, as in floating-point division.
    """
    count = as_column(count)
    population = as_column(population)
    rate = try_divide(count, population) * per
    if on_zero == "null":
        return nanvl(rate, lit(None))
    if on_zero == "ieee":
        return when(population == 0, count * float("inf")).otherwise(rate)
    raise ValueError(f"on_zero must be 'null' or 'ieee', not {on_zero!r}")


def rate_ratio(
    exposed_count: ColumnOrName,
    exposed_population: ColumnOrName,
    unexposed_count: ColumnOrName,
    unexposed_population: ColumnOrName,
) -> Column:
    """Divide the exposed rate by the unexposed rate; return null if any divisor is 0."""
    return try_divide(
        try_divide(exposed_count, exposed_population),
        try_divide(unexposed_count, unexposed_population),
    )
