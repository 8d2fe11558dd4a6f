"""Resolve the area codes in death records to unit names."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, broadcast, col, count, isnotnull

from aftergale.functions.aggregates import distinct_count, total
from aftergale.functions.columns import ColumnOrName
from aftergale.functions.missing import nan_to_null
from aftergale.functions.text import strip_prefix
from aftergale.operators.joins import (
    KeyCountsProvider,
    fits_broadcast,
    shuffle_hash_join,
    join_on_keys,
    skew_aware_join,
)
from aftergale.operators.lookups import fill_from_overrides, recode_from_table
from aftergale.operators.sizing import spread
from aftergale.operators.tables import union_by_name
from aftergale.storage.scratch import stage
from aftergale.study import CODE, NAME, UNIT


@dataclass(frozen=True)
class Gazetteer:
    """The three lookup tables that map area codes to names.

    ``register`` has ``correspondence_code`` and ``name``; ``overrides`` gives a ``manual_name`` to
    codes with no registered name; ``aliases`` maps ``from_name`` to the boundaries' ``to_name``.

    Most register entries are never referenced. If provided, ``codes`` must return every ``adm2``
    that will be looked up; a name lookup too large to broadcast is then filtered to those codes.
    """

    register: DataFrame
    overrides: DataFrame
    aliases: DataFrame
    codes: Callable[[], DataFrame] | None = None

    @cached_property
    def names(self) -> DataFrame:
        """Lookup from known codes to ``adm2_name`` and ``adm2_merge_key``, one row per entry.

        The three tables are combined once, so the records need only a single join.
        """
        registered = self.register.select(CODE, col("name").alias(NAME))
        unregistered = join_on_keys(
            self.overrides.select(CODE), registered, [CODE], "left_anti"
        )
        with_overrides = fill_from_overrides(
            union_by_name(registered, unregistered), self.overrides
        )
        lookup = stage(recode_from_table(with_overrides, self.aliases, NAME, UNIT))
        if self.codes is None or fits_broadcast(lookup):
            return lookup
        referenced_codes = _with_bare_code(self.codes()).select(CODE)
        return stage(join_on_keys(lookup, referenced_codes, [CODE], "left_semi"))


def with_names(
    df: DataFrame, gazetteer: Gazetteer, key_counts: KeyCountsProvider | None = None
) -> DataFrame:
    """Add ``adm2_name`` and ``adm2_merge_key`` to a batch or streaming DataFrame with ``adm2``.

    Duplicate codes in the register cause join fan-out; use ``lookup_fanout`` to find them.
    ``key_counts`` provides row counts by ``adm2``.
    """
    bare_code_counts = key_counts and (lambda: _with_bare_code(key_counts()))
    return skew_aware_join(
        _with_bare_code(df), gazetteer.names, [CODE], bare_code_counts
    ).drop(CODE)


def clean_outcome(
    deaths: DataFrame, gazetteer: Gazetteer, key_counts: KeyCountsProvider | None = None
) -> DataFrame:
    """Add unit names to every death row and replace NaN populations with null."""
    return with_names(
        deaths.withColumn("population", nan_to_null("population")),
        gazetteer,
        key_counts,
    )


def with_summary_names(summary: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Like ``with_names``, for a DataFrame that is aggregated by ``adm2`` and so has no hot keys."""
    keyed = _with_bare_code(summary)
    lookup = gazetteer.names
    if fits_broadcast(lookup):
        return join_on_keys(keyed, broadcast(lookup), [CODE]).drop(CODE)
    return shuffle_hash_join(keyed, lookup, [CODE]).drop(CODE)


def code_totals(deaths: DataFrame, by: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Return total ``deaths``, ``population`` and ``row_count``, grouped by code and ``by``."""
    return deaths.groupBy("adm2", *by).agg(
        total("deaths").alias("deaths"),
        total("population").alias("population"),
        count("*").alias("row_count"),
    )


def named_totals(
    deaths: DataFrame, gazetteer: Gazetteer, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return ``code_totals`` joined to unit names.

    Any sum over the result equals the same sum over ``clean_outcome``, but hot keys are
    pre-aggregated before any shuffle or join.
    """
    return with_summary_names(code_totals(deaths, by), gazetteer)


def totals_by_unit(
    deaths: DataFrame, gazetteer: Gazetteer, by: Sequence[str]
) -> DataFrame:
    """Sum ``deaths`` and ``population`` per merge key and ``by``, excluding unnamed codes."""
    matched = named_totals(deaths, gazetteer, by).filter(isnotnull(UNIT))
    grouped = spread(matched, UNIT, *by[:1]).groupBy(UNIT, *by)
    return grouped.agg(
        F.sum("deaths").alias("deaths"), F.sum("population").alias("population")
    )


def unmatched_codes(
    totals: DataFrame, register: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Return unregistered or unnamed codes from ``code_totals``, unprefixed, with any override."""
    register_stats = register.groupBy(CODE).agg(
        bool_and(isnotnull("name")).alias("named")
    )
    unmatched = join_on_keys(
        _by_bare_code(totals), register_stats.filter("named"), [CODE], "left_anti"
    )
    return join_on_keys(unmatched, overrides, [CODE]).select(
        CODE, "death_rows", "manual_name"
    )


def lookup_fanout(totals: DataFrame, register: DataFrame) -> DataFrame:
    """Report extra rows and deaths from duplicate register entries, per code in ``code_totals``."""
    register_stats = register.groupBy(CODE).agg(
        count("*").alias("listing_count"), distinct_count("name").alias("name_count")
    )
    duplicate_count = col("listing_count") - 1
    return join_on_keys(
        register_stats.filter(duplicate_count > 0),
        _by_bare_code(totals),
        [CODE],
        "inner",
    ).select(
        CODE,
        "listing_count",
        "name_count",
        "death_rows",
        (col("death_rows") * duplicate_count).alias("extra_rows"),
        (col("deaths") * duplicate_count).alias("extra_deaths"),
    )


def _with_bare_code(df: DataFrame) -> DataFrame:
    return df.withColumn(CODE, strip_prefix("adm2"))


def _by_bare_code(totals: DataFrame) -> DataFrame:
    sums = F.sum("row_count").alias("death_rows"), F.sum("deaths").alias("deaths")
    return _with_bare_code(totals).groupBy(CODE).agg(*sums)
