"""Build the datasets for the study's maps and charts. Rendering is left to a plotting tool."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from aftergale.functions.aggregates import total
from aftergale.functions.columns import as_column
from aftergale.functions.rates import rate_per
from aftergale.operators.exact_sums import mean_from_partial_sums, exact_partial_sums
from aftergale.operators.exposure import CATEGORY, TIME
from aftergale.operators.linkage import unmapped_names
from aftergale.operators.maps import (
    aggregate_rate_inputs,
    rate_map_table,
    totals_map_table,
)
from aftergale.operators.mortality import annual_summary, reference_month_rate
from aftergale.operators.ordering import rank_summary
from aftergale.operators.profiling import missing_profile, string_cardinality
from aftergale.operators.storms import frequency_table, yearly_category_counts
from aftergale.operators.tables import filter_years, union_with_label
from aftergale.plans.context import Results, Study, run_concurrently
from aftergale.storage.scratch import staged
from aftergale.study import CATEGORIES

TOTALS_MAP = "total_deaths_map"
RATE_MAP = "crude_rate_map"
MORTALITY_REPORT = "mortality_report"
STORM_REPORT = "storm_report"

Figures = dict[str, DataFrame]


def total_deaths_map(
    boundaries: DataFrame, outcome: DataFrame, results: Results
) -> DataFrame:
    """Write the total deaths for every boundary."""
    return results.store(TOTALS_MAP, totals_map_table(boundaries, outcome))


def crude_rate_map(
    boundaries: DataFrame, outcome: DataFrame, results: Results
) -> DataFrame:
    """Write yearly crude rates per boundary and report names unmatched before alias resolution."""
    with staged(aggregate_rate_inputs(outcome)) as totals:
        rates_df, _ = run_concurrently(
            results.spark,
            lambda: results.store(RATE_MAP, rate_map_table(boundaries, totals)),
            lambda: results.report(
                "unmapped_names", unmapped_names(totals, boundaries)
            ),
        )
    return rates_df


def mortality_report(study: Study, results: Results) -> DataFrame:
    """Build the five mortality chart datasets from one scan of deaths and publish them together."""
    aggregates = {name: total(name) for name in ("deaths", "population")}
    aggregates["counted_rows"] = count("deaths")
    group_keys = ("region", "year", "month", "sex")
    row_rate = rate_per("deaths", "population")
    with staged(
        exact_partial_sums(study.deaths, group_keys, row_rate, aggregates)
    ) as partial_sums, results.together() as pending_results:
        time_figures, region_figures = run_concurrently(
            study.spark,
            lambda: _store_time_charts(pending_results, partial_sums),
            lambda: _store_top_regions(pending_results, partial_sums),
        )
    return _read_figures(results, MORTALITY_REPORT, time_figures | region_figures)


def storm_report(study: Study, results: Results) -> DataFrame:
    """Write record counts for the storm charts and profile the source wind records."""
    study_winds = filter_years(study.winds, TIME, study.years)
    figures, *_ = run_concurrently(
        study.spark,
        lambda: _read_storm_figures(study, results),
        lambda: results.report(
            "storm_report_missing_values", missing_profile(study.winds)
        ),
        lambda: results.report(
            "storm_report_distinct_values", string_cardinality(study_winds)
        ),
    )
    return figures


def _read_storm_figures(study: Study, results: Results) -> DataFrame:
    with staged(
        frequency_table(study.classified_winds(), "year", "month", CATEGORY)
    ) as counts:
        strong_wind_counts = yearly_category_counts(
            counts, exclude=CATEGORIES[0], weight="n"
        )
        figures = {
            "by_year_category": yearly_category_counts(counts, weight="n"),
            "by_year_category_strong": strong_wind_counts,
            "by_category": frequency_table(counts, CATEGORY, weight="n"),
            "by_month": frequency_table(counts, "month", weight="n"),
        }
        rename_map = {"year": "period", "month": "period"}
        renamed_figures = {
            name: df.withColumnsRenamed(rename_map) for name, df in figures.items()
        }
        with results.together() as pending_results:
            _store_figures(pending_results, STORM_REPORT, renamed_figures)
    return _read_figures(results, STORM_REPORT, renamed_figures)


def _store_time_charts(results: Results, partial_sums: DataFrame) -> Figures:
    annual_df = annual_summary(partial_sums)
    rates_by_sex = reference_month_rate(partial_sums, ("year", "sex"))
    monthly_means = partial_sums.groupBy("month").agg(
        _mean_per_row("deaths", "counted_rows")
    )
    figures = {
        "deaths_by_year": _select_chart_points(
            annual_df, "total_deaths", period="year"
        ),
        "crude_rate_by_year": _select_chart_points(
            annual_df, "crude_death_rate", period="year"
        ),
        "mean_deaths_by_month": _select_chart_points(
            monthly_means, "mean", period="month"
        ),
        "july_rate_by_sex": _select_chart_points(
            rates_by_sex, "death_rate", period="year", label="sex"
        ),
    }
    return _store_figures(results, MORTALITY_REPORT, figures)


def _store_top_regions(results: Results, partial_sums: DataFrame) -> Figures:
    """Write the top regions by mean death rate.

    Exact means take the longest to plan, so this runs separately to avoid blocking other charts.
    """
    # Each region has only a few rows per month, so both aggregation steps can share one shuffle.
    means = mean_from_partial_sums(
        partial_sums.repartition("region"), ["region"], "mean"
    )
    top_regions = rank_summary(means, "mean")
    points = _select_chart_points(top_regions, "mean", label="region")
    return _store_figures(results, MORTALITY_REPORT, {"top_regions": points})


def _mean_per_row(sum_col: str, count_col: str) -> Column:
    return try_divide(F.sum(sum_col), F.sum(count_col)).alias("mean")


def _select_chart_points(
    df: DataFrame, value_col: str, period: str | None = None, label: str | None = None
) -> DataFrame:
    return df.select(
        as_column(period or lit(None)).cast("int").alias("period"),
        as_column(label or lit(None)).cast("string").alias("label"),
        col(value_col).cast("double").alias("value"),
    )


def _store_figures(results: Results, report_name: str, figures: Figures) -> Figures:
    write_actions = [
        partial(results.store, f"{report_name}/{name}", df)
        for name, df in figures.items()
    ]
    return dict(
        zip(figures, run_concurrently(results.spark, *write_actions), strict=True)
    )


def _read_figures(results: Results, report_name: str, figures: Figures) -> DataFrame:
    stored_figures = {
        name: results.read(f"{report_name}/{name}", df.schema)
        for name, df in figures.items()
    }
    return union_with_label("figure", stored_figures)
