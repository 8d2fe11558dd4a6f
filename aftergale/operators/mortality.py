"""Totals, rates and seasonal patterns of death counts. Sums and means skip missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    explode,
    grouping,
    isnotnull,
    lit,
    map_from_arrays,
    median,
    percentile_approx,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from aftergale.functions.aggregates import mean, total
from aftergale.functions.dates import in_years, is_month
from aftergale.functions.missing import is_finite_positive, nan_to_null
from aftergale.functions.rates import OnZero, rate_per
from aftergale.operators.exact_sums import exact_mean, exact_total
from aftergale.operators.joins import lookup_join
from aftergale.operators.ordering import chart_order, rank_summary
from aftergale.storage.scratch import stage
from aftergale.study import MID_YEAR_MONTH, RATE_BASE, STUDY_YEARS

PERCENTILES = (5, 25, 50, 75, 95)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def _yearly_sums(
    count: str = "deaths",
    population: str = "population",
    ref_month: int = MID_YEAR_MONTH,
) -> tuple[Column, Column]:
    return (
        total(count).alias("total_deaths"),
        total(population, where=col("month") == ref_month).alias("mid_year_population"),
    )


def _rate_if_positive_population(per: float = RATE_BASE) -> Column:
    rate = rate_per("total_deaths", "mid_year_population", per)
    return when(col("mid_year_population") > 0, rate)


def unit_totals(df: DataFrame, unit: str, count: str = "deaths") -> DataFrame:
    """Return ``total_deaths`` per unit across all years."""
    return df.groupBy(unit).agg(total(count).alias("total_deaths"))


def crude_rate(
    df: DataFrame,
    keys: Sequence[str],
    count: str = "deaths",
    population: str = "population",
    ref_month: int = MID_YEAR_MONTH,
    per: int = RATE_BASE,
) -> DataFrame:
    """Compute each group's crude death rate, ``cdr_<per>``, using its ``ref_month`` population.

    Groups without a positive population in that month are dropped.
    """
    sums = df.groupBy(*keys).agg(*_yearly_sums(count, population, ref_month))
    valid_sums = sums.filter(col("mid_year_population") > 0)
    return valid_sums.withColumn(f"cdr_{per}", _rate_if_positive_population(per))


def rankable_crude_rate(deaths: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``crude_rate`` with an exact population sum, so that equal groups always tie."""
    mid_year_population = when(col("month") == MID_YEAR_MONTH, col("population"))
    extra_aggs = {"total_deaths": total("deaths")}
    sums = exact_total(
        deaths, keys, mid_year_population, "mid_year_population", extra_aggs
    )
    valid_sums = sums.filter(col("mid_year_population") > 0)
    return valid_sums.withColumn(f"cdr_{RATE_BASE}", _rate_if_positive_population())


def top_units_by_year(
    deaths: DataFrame, years: range = STUDY_YEARS, k: int = 10
) -> DataFrame:
    """Rank the top ``k`` codes by crude rate in each of ``years``, including ties."""
    filtered = deaths.filter(isnotnull("adm2") & in_years("year", years))
    rates = rankable_crude_rate(filtered, ("year", "adm2"))
    return rank_summary(rates, f"cdr_{RATE_BASE}", k, within=["year"], rank="rate_rank")


def regional_crude_rates(deaths: DataFrame) -> DataFrame:
    """Return deaths, crude rate and latest report time per region and year (batch or streaming)."""
    sums = deaths.groupBy("region", "year").agg(
        *_yearly_sums(), F.max("received_at").alias("last_received_at")
    )
    return sums.select(
        "region",
        "year",
        "total_deaths",
        "mid_year_population",
        _rate_if_positive_population().alias("crude_death_rate"),
        "last_received_at",
    )


def annual_summary(
    df: DataFrame,
    count: str = "deaths",
    population: str = "population",
    ref_month: int = MID_YEAR_MONTH,
    per: int = RATE_BASE,
    on_zero: OnZero = "null",
) -> DataFrame:
    """Return yearly total deaths, mean deaths per input row, mid-year population and crude rate."""
    deaths_sum, population_sum = _yearly_sums(count, population, ref_month)
    sums = df.groupBy("year").agg(
        deaths_sum, mean(count).alias("mean_monthly_deaths"), population_sum
    )
    rate = rate_per("total_deaths", "mid_year_population", per, on_zero)
    return sums.withColumn("crude_death_rate", rate)


def reference_month_rate(
    df: DataFrame,
    keys: Sequence[str],
    count: str = "deaths",
    population: str = "population",
    ref_month: int = MID_YEAR_MONTH,
    per: int = RATE_BASE,
    on_zero: OnZero = "null",
) -> DataFrame:
    """Compute ``death_rate`` for ``ref_month`` only, which is about a twelfth of a yearly rate."""
    sums = (
        df.filter(col("month") == ref_month)
        .groupBy(*keys)
        .agg(total(count).alias(count), total(population).alias(population))
    )
    return sums.withColumn("death_rate", rate_per(count, population, per, on_zero))


def mean_of_rates(
    df: DataFrame,
    keys: Sequence[str],
    count: str = "deaths",
    population: str = "population",
    per: int = RATE_BASE,
    on_zero: OnZero = "null",
) -> DataFrame:
    """Compute ``avg_death_rate``, each group's mean row-level rate, not weighted by population.

    The rates are summed exactly, so groups with the same rates get the same mean.
    """
    return exact_mean(
        df, keys, rate_per(count, population, per, on_zero), "avg_death_rate"
    )


def top_regions(region_rates: DataFrame, k: int = 10) -> DataFrame:
    """Rank the top ``k`` regions by ``avg_death_rate``, including ties, and add chart positions."""
    ranked = rank_summary(region_rates, "avg_death_rate", k, rank="rate_rank")
    chart_window = Window.orderBy(
        *chart_order("region", ranked.schema["avg_death_rate"])
    )
    return ranked.withColumn("chart_position", row_number().over(chart_window))


def seasonal_profile(
    df: DataFrame, periods: Sequence[str] = ("month",), value: str = "deaths"
) -> DataFrame:
    """Compute the count, mean, exact median, sample stddev and total of ``value`` per period.

    Grouping by month yields only twelve large groups, so the rows are pre-aggregated into a
    frequency table and the median is derived from its cumulative count.
    """
    frequencies = df.groupBy(*periods, nan_to_null(value).alias("_value")).agg(
        F.count(nan_to_null(value)).alias("_rows")
    )
    x, freq = col("_value"), col("_rows")
    running_window = Window.partitionBy(*periods).orderBy(x)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = frequencies.withColumns(
        {
            "_reached": F.sum(freq).over(running_window),
            "_half": F.sum(freq).over(full_window) / 2,
            "_mean": try_divide(
                F.sum(x * freq).over(full_window), F.sum(freq).over(full_window)
            ),
        }
    )
    spans_midpoint = col("_half").between(col("_reached") - freq, col("_reached"))
    sum_of_squares = F.sum(F.pow(x - col("_mean"), 2) * freq)
    return cumulative.groupBy(*periods).agg(
        F.sum(freq).alias("value_count"),
        F.max("_mean").alias(f"avg_{value}"),
        avg(when(spans_midpoint, x)).alias(f"median_{value}"),
        sqrt(try_divide(sum_of_squares, F.sum(freq) - 1)).alias(f"sd_{value}"),
        total(x * freq).alias(f"total_{value}"),
    )


def regional_seasonal_totals(
    deaths: DataFrame, years: range = STUDY_YEARS
) -> DataFrame:
    """Summarise monthly death totals across years, per region and calendar month."""
    valid_deaths = deaths.filter(
        in_years("year", years) & is_month() & isnotnull("deaths")
    )
    totals = valid_deaths.groupBy("region", "year", "month").agg(
        F.sum("deaths").alias("deaths")
    )
    return totals.groupBy("region", "month").agg(
        F.count("*").alias("year_count"),
        avg("deaths").alias("avg_deaths"),
        median("deaths").alias("median_deaths"),
        stddev_samp("deaths").alias("sd_deaths"),
    )


def crude_rate_breakdown(deaths: DataFrame) -> DataFrame:
    """Compute yearly crude rates overall, by sex, by region and by both, labelled by ``breakdown``.

    Subtotals are rolled up from the finest grain to avoid copying raw rows for each grouping set.
    """
    base_totals = deaths.groupBy("year", "region", "sex").agg(*_yearly_sums())
    levels = [["year"], ["year", "sex"], ["year", "region"], ["year", "region", "sex"]]
    grouped_by = [when(grouping(name) == 0, name) for name in levels[-1]]
    sums = base_totals.groupingSets(levels, *levels[-1]).agg(
        concat_ws("_", *grouped_by).alias("breakdown"),
        F.sum("total_deaths").alias("total_deaths"),
        F.sum("mid_year_population").alias("mid_year_population"),
    )
    rate = _rate_if_positive_population().alias("crude_death_rate")
    return sums.select(
        "breakdown", *levels[-1], "total_deaths", "mid_year_population", rate
    )


def standardised_rates(
    deaths: DataFrame,
    strata: Sequence[str] = ("sex", "age_group"),
    years: range = STUDY_YEARS,
) -> DataFrame:
    """Return yearly rates per code, directly standardised by ``strata`` to the pooled population."""
    complete_rows = deaths.filter(in_years("year", years)).dropna(
        subset=["adm2", *strata]
    )
    stratum_rates = stage(crude_rate(complete_rows, ("adm2", "year", *strata)))
    weights = stratum_rates.groupBy(*strata).agg(
        F.sum("mid_year_population").alias("weight")
    )
    weighted_rate = F.sum(col(f"cdr_{RATE_BASE}") * col("weight")) / F.sum("weight")
    return (
        lookup_join(stratum_rates, weights, strata)
        .groupBy("adm2", "year")
        .agg(
            F.count("*").alias("stratum_count"),
            weighted_rate.alias("standardised_rate"),
        )
    )


def approx_rate_quantiles(
    deaths: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of the row-level death rate for each calendar month."""
    valid_rows = deaths.filter(
        is_month() & (col("deaths") >= 0) & is_finite_positive("population")
    )
    estimates = percentile_approx(
        rate_per("deaths", "population"),
        [percentile / 100 for percentile in percentiles],
        PERCENTILE_ACCURACY,
    )
    monthly_stats = valid_rows.groupBy("month").agg(
        F.count("*").alias("row_count"),
        map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
    )
    exploded = monthly_stats.select(
        "*", explode("estimates").alias("percentile", "rate_estimate")
    )
    return exploded.select("month", "percentile", "row_count", "rate_estimate")
