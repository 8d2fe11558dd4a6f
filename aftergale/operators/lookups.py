"""Enrich records with names, attributes and measurements from lookup tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col

from aftergale.functions.text import strip_prefix
from aftergale.operators.histories import history_join, build_unit_histories
from aftergale.operators.joins import (
    KeyCountsProvider,
    fits_broadcast,
    join_on_keys,
    skew_aware_join,
)
from aftergale.operators.tables import fill_missing
from aftergale.storage.scratch import stage
from aftergale.study import CODE, CODE_PREFIX, NAME, UNIT_MONTH_KEYS


def attach_attributes(
    records: DataFrame,
    dimension: DataFrame,
    on: Mapping[str, str],
    columns: Mapping[str, str],
    loads: KeyCountsProvider | None = None,
) -> DataFrame:
    """Add attributes of a dimension table to every record; unmatched records get nulls.

    ``on`` maps the records' join keys to the dimension's, and ``columns`` maps each new column
    to its source column in the dimension.
    """
    projection = [col(source).alias(name) for name, source in {**on, **columns}.items()]
    return skew_aware_join(records, dimension.select(*projection), list(on), loads)


def code_lookup(
    records: DataFrame,
    codes: DataFrame,
    on: str = "adm2",
    value_col: str = "name",
    prefix: str = CODE_PREFIX,
) -> DataFrame:
    """Look up ``adm2_name`` by unprefixed code; duplicate register entries multiply rows."""
    with_code = records.withColumn("_bare_code", strip_prefix(on, prefix))
    return attach_attributes(
        with_code, codes, {"_bare_code": CODE}, {NAME: value_col}
    ).drop("_bare_code")


def fill_from_overrides(
    df: DataFrame,
    overrides: DataFrame,
    on: str = CODE,
    target_col: str = NAME,
    value_col: str = "manual_name",
) -> DataFrame:
    """Fill nulls in ``target_col`` from an overrides table, leaving existing values unchanged."""
    fill_values = overrides.select(on, col(value_col).alias("_patch"))
    joined = join_on_keys(df, fill_values, [on])
    return joined.withColumn(target_col, coalesce(target_col, "_patch")).drop("_patch")


def recode_from_table(
    df: DataFrame, aliases: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Copy ``source_col`` to ``target_col``, mapping ``from_name`` to ``to_name`` (one hop)."""
    replacements = aliases.select(
        col("from_name").alias(source_col), col("to_name").alias("_to")
    )
    joined = join_on_keys(df, replacements, [source_col])
    return joined.withColumn(target_col, coalesce("_to", source_col)).drop("_to")


def panel_join(
    records: DataFrame,
    measurements: DataFrame,
    keys: Sequence[str] = UNIT_MONTH_KEYS,
    fill: float | None = None,
    loads: KeyCountsProvider | None = None,
) -> DataFrame:
    """Left-join unit-month measurements to records, replacing missing values with ``fill``.

    With the default ``keys``, ``loads`` only needs to provide counts per unit.
    """
    measurements = stage(measurements)
    if fits_broadcast(measurements):
        joined = join_on_keys(records, broadcast(measurements), keys)
    elif tuple(keys) != UNIT_MONTH_KEYS:
        joined = skew_aware_join(records, measurements, keys, loads)
    elif (histories := build_unit_histories(measurements, records)) is None:
        joined = skew_aware_join(records, measurements, keys)
    else:
        joined = history_join(records, histories, loads=loads)
    if fill is None:
        return joined
    return fill_missing(
        joined, [name for name in measurements.columns if name not in keys], fill
    )


def boundary_join(
    boundaries: DataFrame, df: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join boundaries by name to ``df``'s ``on`` column, dropping its unmatched rows by default."""
    return join_on_keys(
        boundaries, df.withColumnRenamed(on, "shape_name"), ["shape_name"], how
    )
