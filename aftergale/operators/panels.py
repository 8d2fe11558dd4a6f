"""Panel datasets that combine death counts with storm exposure."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from aftergale.functions.aggregates import strict_aggregate
from aftergale.functions.columns import flag
from aftergale.functions.missing import nan_to_null
from aftergale.operators.exposure import (
    KNOTS,
    LagBasis,
    exposed_months,
    exposure_windows,
    lagged,
    monthly_exposure,
    window_flag,
    window_label,
)
from aftergale.operators.histories import history_join, build_unit_histories
from aftergale.operators.joins import KeyCountsProvider, fits_broadcast, join_on_keys
from aftergale.operators.lookups import panel_join
from aftergale.operators.naming import (
    Gazetteer,
    clean_outcome,
    code_totals,
    with_summary_names,
    named_totals,
    totals_by_unit,
)
from aftergale.operators.sizing import spread
from aftergale.operators.tables import fill_missing, union_by_name
from aftergale.operators.validation import filter_valid_deaths
from aftergale.storage.scratch import stage
from aftergale.study import (
    LAGS,
    STORM_KNOTS,
    STUDY_YEARS,
    UNIT,
    UNIT_MONTH_KEYS,
    WINDOW_SPANS,
)

SEX_CELL = (*UNIT_MONTH_KEYS, "sex")
RECENT = window_flag(1)
PANEL_LAGS = (0, *LAGS)


def exposure_outcome_panel(
    exposure: DataFrame,
    outcome: DataFrame,
    basis: LagBasis = "rows",
    loads: KeyCountsProvider | None = None,
) -> DataFrame:
    """Join each cleaned death row to its unit-month's two exposure flags, peak wind and storm count.

    Months without wind records are filled with zeros, and the row count is preserved. Passing
    per-unit row counts as ``loads`` avoids a second scan of ``outcome``.
    """
    windows = exposure_windows(monthly_exposure(exposure), basis)
    return panel_join(outcome, windows, fill=0, loads=loads)


def with_names_and_measurements(
    deaths: DataFrame,
    gazetteer: Gazetteer,
    measurements: DataFrame,
    totals_provider: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Add unit names and unit-month ``measurements`` to raw death rows, filling gaps with zeros.

    Equivalent to ``clean_outcome`` followed by ``panel_join``, but shuffles the rows at most once.
    If the names can't be broadcast, they are pre-joined to the measurements in one lookup by code.
    ``totals_provider`` optionally supplies the materialised ``code_totals`` of these rows.
    """
    get_totals = totals_provider or (lambda: stage(code_totals(deaths)))
    histories = (
        None
        if fits_broadcast(gazetteer.names)
        else build_unit_histories(measurements, deaths)
    )
    if histories is None:
        outcome = clean_outcome(deaths, gazetteer, get_totals)
        return panel_join(
            outcome,
            measurements,
            fill=0,
            loads=lambda: with_summary_names(get_totals(), gazetteer),
        )
    key_counts = get_totals()
    units = with_summary_names(key_counts.select("adm2").distinct(), gazetteer)
    lookup = stage(join_on_keys(units, histories, [UNIT]))
    cleaned = deaths.withColumn("population", nan_to_null("population"))
    joined = history_join(cleaned, lookup, "adm2", lambda: key_counts)
    return fill_missing(joined, measurements.drop(*UNIT_MONTH_KEYS).columns)


def stratified_collapse(
    panel: DataFrame,
    keys: Sequence[str] = (*SEX_CELL, RECENT),
    count: str = "deaths",
    population: str = "population",
    population_agg: Literal["mean", "sum"] = "mean",
) -> DataFrame:
    """Sum ``count`` and average or sum ``population`` per group; any missing value yields null.

    The mean guards against duplicate rows. If the rows are finer strata, only the sum gives the
    group's true population.
    """
    agg_funcs = {"mean": avg, "sum": F.sum}
    if population_agg not in agg_funcs:
        raise ValueError(
            f"population_agg must be 'mean' or 'sum', not {population_agg!r}"
        )
    return panel.groupBy(*keys).agg(
        strict_aggregate(F.sum, count).alias(count),
        strict_aggregate(agg_funcs[population_agg], population).alias(population),
    )


def sex_sums(deaths: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Compute partial sums for the sex-stratified panel that can be merged with later batches."""
    row_partials = deaths.withColumns(
        {"population_sum": col("population"), "row_count": lit(1)}
    )
    by_code = merge_sex_sums(row_partials, ("adm2", "year", "month", "sex"))
    return merge_sex_sums(spread(with_summary_names(by_code, gazetteer), UNIT, "year"))


def merge_sex_sums(sums: DataFrame, keys: Sequence[str] = SEX_CELL) -> DataFrame:
    """Merge ``sex_sums`` rows by ``keys``, propagating nulls."""
    return sums.groupBy(*keys).agg(
        strict_aggregate(F.sum, "deaths").alias("deaths"),
        strict_aggregate(F.sum, "population_sum").alias("population_sum"),
        F.sum("row_count").alias("row_count"),
    )


def with_exposure_windows(
    summary: DataFrame, monthly: DataFrame, basis: LagBasis = "rows"
) -> DataFrame:
    """Add the main panel's trailing exposure flags to a DataFrame aggregated by unit-month."""
    flags = [window_flag(span) for span in WINDOW_SPANS]
    windows = exposure_windows(monthly, basis).select(*UNIT_MONTH_KEYS, *flags)
    return fill_missing(join_on_keys(summary, windows, UNIT_MONTH_KEYS), flags)


def sex_panel_from_sums(flagged_sums: DataFrame) -> DataFrame:
    """Finalise flagged ``sex_sums`` to match ``stratified_collapse`` applied to the main panel."""
    mean_population = col("population_sum") / col("row_count")
    return flagged_sums.select(
        *SEX_CELL, RECENT, "deaths", mean_population.alias("population")
    )


def sex_stratified_panel(
    deaths: DataFrame, gazetteer: Gazetteer, exposure: DataFrame
) -> DataFrame:
    """Build the panel aggregated by unit, month and sex, without building the main panel first."""
    flagged = with_exposure_windows(
        sex_sums(deaths, gazetteer), monthly_exposure(exposure)
    )
    return sex_panel_from_sums(flagged)


def lag_flag(lag: int) -> str:
    """Return the ``unit_month_panel`` column name for exposure exactly ``lag`` months earlier."""
    return f"exposed_lag{lag}"


def lag_peak(lag: int) -> str:
    """Return the ``unit_month_panel`` column name for peak wind exactly ``lag`` months earlier."""
    return f"peak_knots_lag{lag}" if lag else "peak_knots"


def peak_wind_within(span: int) -> Column:
    """Return the peak wind over a ``unit_month_panel`` row's month and the prior ``span`` months."""
    return greatest(lit(0), *(lag_peak(lag) for lag in range(span + 1)))


def exposed_within(span: int, knots: float = STORM_KNOTS) -> Column:
    """Return whether ``peak_wind_within(span)`` is at least ``knots``."""
    return peak_wind_within(span) >= knots


def is_unexposed() -> Column:
    """Return whether a ``unit_month_panel`` row has no exposure in its month or at any lag."""
    return ~exposed_within(max(LAGS))


def stratum_months(
    deaths: DataFrame,
    gazetteer: Gazetteer,
    strata: Sequence[str],
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Sum valid deaths and population by named unit, month and non-missing ``strata``."""
    complete_rows = filter_valid_deaths(deaths, years).dropna(subset=list(strata))
    return totals_by_unit(complete_rows, gazetteer, ("year", "month", *strata))


def unit_month_panel(
    deaths: DataFrame,
    gazetteer: Gazetteer,
    exposure: DataFrame,
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Sum valid deaths and population per unit-month, with peak wind and exposure at each lag.

    Deaths and winds are unioned rather than joined, so that a month with wind but no deaths still
    contributes to the calendar lags of later months. The result is partitioned by unit, so
    downstream per-unit operations need no further shuffle.
    """
    totals = named_totals(
        filter_valid_deaths(deaths, years), gazetteer, ("year", "month")
    )
    unioned = union_by_name(
        totals.select(*UNIT_MONTH_KEYS, "deaths", "population"),
        exposure.select(*UNIT_MONTH_KEYS, KNOTS),
    )
    unit_months = (
        unioned.filter(isnotnull(UNIT))
        .groupBy(*UNIT_MONTH_KEYS)
        .agg(
            F.sum("deaths").alias("deaths"),
            F.sum("population").alias("population"),
            greatest(F.max(KNOTS), lit(0)).alias(lag_peak(0)),
        )
    )
    peaks = {
        lag_peak(lag): coalesce(lagged(lag_peak(0), lag, "calendar"), lit(0))
        for lag in LAGS
    }
    flags = {
        lag_flag(lag): flag(col(lag_peak(lag)) >= STORM_KNOTS) for lag in PANEL_LAGS
    }
    return unit_months.withColumns(peaks).withColumns(flags).filter(isnotnull("deaths"))


def unmatched_exposure(exposure: DataFrame, outcome: DataFrame) -> DataFrame:
    """Return exposed unit-months that have no matching outcome row, with the ``reason``."""
    unioned = union_by_name(
        exposed_months(exposure),
        outcome.select(*UNIT_MONTH_KEYS, lit(1).alias("reported")),
    )
    unit_months = unioned.groupBy(*UNIT_MONTH_KEYS).agg(
        F.max("peak_knots").alias("peak_knots"), F.max("reported").alias("reported")
    )
    is_known_unit = isnotnull(F.max("reported").over(Window.partitionBy(UNIT)))
    return (
        unit_months.withColumn(
            "reason", when(is_known_unit, "month_absent").otherwise("unknown_unit")
        )
        .filter(isnull("reported"))
        .drop("reported")
    )


def lag_basis_comparison(
    deaths: DataFrame, gazetteer: Gazetteer, exposure: DataFrame
) -> DataFrame:
    """Count panel rows and deaths by window, year, row-based flag and calendar-based flag."""
    monthly = monthly_exposure(exposure)
    with_row_flags = with_exposure_windows(
        named_totals(deaths, gazetteer, ("year", "month")), monthly, "rows"
    )
    row_flags = {window_flag(span): f"row_flag_{span}" for span in WINDOW_SPANS}
    with_both_flags = with_exposure_windows(
        with_row_flags.withColumnsRenamed(row_flags), monthly, "calendar"
    )
    window_structs = [
        struct(
            lit(window_label(span)).alias("exposure_window"),
            col(row_flags[window_flag(span)]).alias("row_flag"),
            col(window_flag(span)).alias("calendar_flag"),
        )
        for span in WINDOW_SPANS
    ]
    return (
        with_both_flags.select(
            "year", "row_count", "deaths", inline(array(*window_structs))
        )
        .groupBy("exposure_window", "year", "row_flag", "calendar_flag")
        .agg(F.sum("row_count").alias("row_count"), F.sum("deaths").alias("deaths"))
    )
