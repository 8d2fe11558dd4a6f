"""Pack monthly measurements into one row per unit and look up each record's month after joining.

Joining by unit needs only per-unit key counts and lookup rows. Joining by unit-month needs two
hundred times as many and shuffles them several times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    col,
    collect_list,
    get,
    shiftleft,
    size,
    struct,
)

from aftergale.functions.columns import exact_column
from aftergale.operators.joins import KeyCountsProvider, skew_aware_join
from aftergale.operators.sizing import spread
from aftergale.storage.scratch import stage
from aftergale.study import UNIT, UNIT_MONTH_KEYS

_MONTH = ("year", "month")
_KEYS = "_month_keys"
_VALUES = "_month_values"


def build_unit_histories(
    measurements: DataFrame, records: DataFrame
) -> DataFrame | None:
    """Stage one row per unit with all its measurements, for ``history_join`` with ``records``.

    Return None if there are no measure columns, or if only a join by unit-month would be correct:
    when a month is duplicated or null, or when the year and month columns are not of type int.
    """
    measures = measurements.drop(*UNIT_MONTH_KEYS).columns
    key_types = {
        dtype
        for df in (measurements, records)
        for _, dtype in df.select(*_MONTH).dtypes
    }
    if key_types != {"int"} or not measures:
        return None
    entry = struct(
        _month_key().alias("key"), struct(*map(exact_column, measures)).alias("row")
    )
    units = (
        spread(measurements, UNIT)
        .groupBy(UNIT)
        .agg(collect_list(entry).alias("months"))
    )
    histories = stage(
        units.select(UNIT, "months.key", "months.row").toDF(UNIT, _KEYS, _VALUES)
    )
    has_invalid_keys = size(array_distinct(array_compact(_KEYS))) < size(_KEYS)
    return histories if histories.filter(has_invalid_keys).isEmpty() else None


def history_join(
    records: DataFrame,
    histories: DataFrame,
    key: str = UNIT,
    loads: KeyCountsProvider | None = None,
) -> DataFrame:
    """Left-join ``build_unit_histories`` output on ``key`` and extract each record's month."""
    joined = skew_aware_join(records, histories, [key], loads, split_by=_MONTH)
    position = array_position(_KEYS, _month_key()).cast("int") - 1
    with_month_values = joined.withColumn(_VALUES, get(_VALUES, position))
    return with_month_values.select("*", f"{_VALUES}.*").drop(_KEYS, _VALUES)


def _month_key() -> Column:
    """Pack year and month into a 64-bit key, so that even out-of-range months cannot collide."""
    year, month = (col(part).cast("bigint") for part in _MONTH)
    return shiftleft(year, 32).bitwiseOR(month.bitwiseAND(0xFFFFFFFF))
