"""Cleaning stage: key wind and death data by unit name, write it, and report quality issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from aftergale.functions.aggregates import total
from aftergale.functions.dates import date_parts, parse_timestamp
from aftergale.functions.missing import nan_to_null
from aftergale.operators import naming
from aftergale.operators.exposure import TIME
from aftergale.operators.linkage import EXPOSURE_ONLY, OUTCOME_ONLY, name_overlap
from aftergale.operators.profiling import missing_count, missing_profile
from aftergale.operators.sets import BOTH
from aftergale.operators.storms import frequency_table
from aftergale.operators.tables import filter_years, union_by_name
from aftergale.operators.validation import flag_invalid_rows
from aftergale.plans.context import CHECKS, Results, Study, run_concurrently
from aftergale.sources import schemas
from aftergale.sources.tables import GAZETTEER_TABLES
from aftergale.storage.scratch import stage
from aftergale.study import NAME, STUDY_YEARS

EXPOSURE = "clean_exposure"
OUTCOME = "clean_outcome"
SUMMARY = "cleaning_summary"
QUARANTINE = "quarantined_deaths"
INPUTS = ("storm_winds", "boundaries", "death_counts", *GAZETTEER_TABLES)


def write_exposure(study: Study, results: Results) -> DataFrame:
    """Write the cleaned wind records to CSV."""
    return results.store_csv(EXPOSURE, study.exposure())


def write_outcome(study: Study, results: Results) -> DataFrame:
    """Write the cleaned death records to CSV."""
    return results.store_csv(OUTCOME, study.outcome())


def read_stored_exposure(results: Results) -> DataFrame:
    """Read the cleaned wind records written by ``write_exposure``."""
    return results.read_csv(EXPOSURE, schemas.CLEAN_EXPOSURE)


def read_stored_outcome(results: Results) -> DataFrame:
    """Read the cleaned death records written by ``write_outcome``."""
    return results.read_csv(OUTCOME, schemas.CLEAN_OUTCOME)


def clean_exposure(study: Study, results: Results) -> DataFrame:
    """Write the cleaned wind records and report missing values in the raw data."""
    exposure, _ = run_concurrently(
        study.spark,
        lambda: write_exposure(study, results),
        lambda: results.report("missing_wind_values", missing_profile(study.winds)),
    )
    return exposure


def clean_outcome(study: Study, results: Results) -> DataFrame:
    """Write the cleaned death records and report codes and rows with no matching unit name."""
    code_totals = study.death_codes
    cleaned_df = study.outcome()
    unmatched_count = missing_count(study.outcome_loads(), NAME, "row_count")
    outcome, *_ = run_concurrently(
        study.spark,
        lambda: results.store_csv(OUTCOME, cleaned_df),
        lambda: _report_unnamed_codes(code_totals, study, results),
        lambda: results.report("unnamed_rows", unmatched_count.toDF("unnamed_rows")),
    )
    return outcome


def cleaning_run(study: Study, results: Results) -> DataFrame:
    """Clean both sources and return summary metrics as ``measure`` and ``value`` rows.

    Both tables and their quality reports are published together, so downstream joins never mix
    output from different runs.
    """
    study.require(*INPUTS)
    with results.together() as pending_results:
        summary = _clean_and_summarise(study, pending_results)
    return results.read_csv(f"{CHECKS}/{SUMMARY}", summary.schema)


def _clean_and_summarise(study: Study, results: Results) -> DataFrame:
    code_totals = study.death_codes
    exposure_name_counts, outcome_name_counts, unmatched_codes = run_concurrently(
        study.spark,
        lambda: stage(frequency_table(clean_exposure(study, results), NAME)),
        lambda: stage(frequency_table(write_outcome(study, results), NAME)),
        lambda: _report_unnamed_codes(code_totals, study, results),
    )
    overlap = name_overlap(outcome_name_counts, exposure_name_counts)
    side = col("side")
    measures = union_by_name(
        _aggregate_measures(study.winds, wind_rows_read=count("*")),
        _aggregate_measures(study.deaths, death_rows_read=count("*")),
        _aggregate_measures(exposure_name_counts, exposure_rows_written=total("n")),
        _aggregate_measures(
            outcome_name_counts,
            outcome_rows_written=total("n"),
            outcome_rows_unnamed=total("n", where=isnull(NAME)),
        ),
        _aggregate_measures(unmatched_codes, codes_unnamed=count("*")),
        _aggregate_measures(
            overlap,
            names_shared=count_if(side == BOTH),
            names_outcome_only=count_if(side == OUTCOME_ONLY),
            names_exposure_only=count_if(side == EXPOSURE_ONLY),
        ),
    )
    summary, _ = run_concurrently(
        study.spark,
        lambda: results.report(SUMMARY, measures.hint("rebalance")),
        lambda: results.report("one_sided_names", overlap.filter(side != BOTH)),
    )
    return summary


def parse_wind_timestamps(
    winds: DataFrame, raw_time_col: str, results: Results, years: range = STUDY_YEARS
) -> DataFrame:
    """Parse wind timestamp strings in common formats and keep the records within ``years``.

    Inserts the parsed timestamp after ``raw_time_col`` and appends its date parts. Counts of null
    and unparseable timestamps are reported first, because the year filter drops them silently.
    """
    timestamp = parse_timestamp(raw_time_col)
    parse_stats = winds.agg(
        count("*").alias("records"),
        count_if(isnull(raw_time_col)).alias("missing_times"),
        count_if(isnotnull(raw_time_col) & isnull(timestamp)).alias("unreadable_times"),
    )
    results.report("undated_wind_records", parse_stats)
    columns = winds.columns
    columns.insert(columns.index(raw_time_col) + 1, timestamp.alias(TIME))
    filtered_df = filter_years(winds.select(*columns), TIME, years)
    return filtered_df.withColumns(
        {"vmax_sust": nan_to_null("vmax_sust"), **date_parts(TIME)}
    )


def validate_deaths(study: Study, results: Results) -> DataFrame:
    """Write valid and invalid death records to separate tables and return the quarantined rows.

    Also reports counts by failure reason. Both tables are published together, so they always form
    a complete split of the same input.
    """
    flagged_df = flag_invalid_rows(study.deaths, study.years)

    def write_quarantine(pending_results: Results) -> None:
        quarantine_df = pending_results.store(
            QUARANTINE, flagged_df.filter(isnotnull("reason"))
        )
        pending_results.report(
            "quarantine_reasons", frequency_table(quarantine_df, "reason")
        )

    valid_df = flagged_df.filter(isnull("reason")).drop("reason")
    with results.together() as pending_results:
        run_concurrently(
            study.spark,
            lambda: write_quarantine(pending_results),
            lambda: pending_results.store("accepted_deaths", valid_df),
        )
    return results.read(QUARANTINE, flagged_df.schema)


def _report_unnamed_codes(
    code_totals: DataFrame, study: Study, results: Results
) -> DataFrame:
    register = study.gazetteer.register
    overrides = study.gazetteer.overrides
    return results.report(
        "unnamed_codes", naming.unmatched_codes(code_totals, register, overrides)
    )


def _aggregate_measures(df: DataFrame, **aggregates: Column) -> DataFrame:
    wide_df = df.agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    return wide_df.unpivot([], list(aggregates), "measure", "value")
