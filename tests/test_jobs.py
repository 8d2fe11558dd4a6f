"""Tests for batch job outputs, data quality reports, input validation and resuming the study."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aftergale.errors import InputError
from aftergale.plans import merging
from aftergale.plans.cleaning import parse_wind_timestamps
from aftergale.queries import cleaning, exposure, ingest, maps, temperature, updates
from aftergale.queries.catalogue import all_queries
from aftergale.queries.linkage import BOUNDARY_NAME_GAPS_SQL, UNMATCHED_CODES_SQL
from aftergale.storage import filesystem
from aftergale.storage.scratch import get_checkpoint_folder
from tests.support.compare import (
    assert_matches_sql,
    rows_of,
    run_sql,
    get_reference_sql,
    read_csv_rows,
)
from tests.support.faults import crashing
from tests.support.inputs import arrow_table


def list_data_files(folder):
    return sorted(Path(folder).rglob("part-*"))


def test_cleaning_writes_data_quality_reports(spark, odd_dir, results):
    metrics = dict(rows_of(cleaning.cleaning_run(spark, odd_dir, results.folder)))
    outcome = read_csv_rows(results.path("clean_outcome"))
    assert len(outcome) == metrics["outcome_rows_written"]
    assert (
        sum(row["adm2_name"] == "NA" for row in outcome)
        == metrics["outcome_rows_unnamed"]
        > 0
    )
    checks = {
        path.name: read_csv_rows(path)
        for path in Path(results.path("checks")).iterdir()
    }
    assert {name: len(rows) for name, rows in checks.items()} == {
        "cleaning_summary": 9,
        "missing_wind_values": 5,
        "unnamed_codes": len(run_sql(UNMATCHED_CODES_SQL, odd_dir)),
        "one_sided_names": metrics["names_outcome_only"]
        + metrics["names_exposure_only"],
    }


@pytest.mark.parametrize(
    "job",
    [ingest.wind_csv_ingest, ingest.death_rds_ingest, ingest.boundary_geojson_ingest],
)
def test_ingest_writes_only_to_results_folder(spark, small_dir, results, job):
    checkpoints_before = filesystem.list_names(spark, get_checkpoint_folder(spark))
    ingested_df = job(spark, small_dir, results.folder)
    assert not ingested_df.isEmpty()
    assert all(results.folder in file for file in ingested_df.inputFiles())
    assert (
        filesystem.list_names(spark, get_checkpoint_folder(spark)) == checkpoints_before
    )


def test_invalid_wind_timestamps_are_counted_before_year_filter(table, results):
    times = [
        "2023-01-01T03:00+08:00",
        "2006-01-01T03:00+08:00",
        "2010-02-30",
        "noon",
        None,
    ]
    winds_df = table(
        "said string, vmax_sust double", *((time, float("nan")) for time in times)
    )
    expected = (times[0], datetime(2022, 12, 31, 19), None, 2022, 12, 31)
    assert rows_of(parse_wind_timestamps(winds_df, "said", results)) == [expected]
    expected_counts = {"records": "5", "missing_times": "1", "unreadable_times": "2"}
    assert read_csv_rows(results.path("checks/undated_wind_records")) == [
        expected_counts
    ]


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, odd_dir, results):
    quarantine_df = cleaning.death_counts_validation(spark, odd_dir, results.folder)
    accepted_df = spark.read.parquet(results.path("accepted_deaths"))
    input_sql = f"{cleaning.DERIVED_TABLES_SQL} SELECT * FROM deaths"
    assert_matches_sql(
        accepted_df.unionByName(quarantine_df.drop("reason")), input_sql, odd_dir
    )
    reasons = read_csv_rows(results.path("checks/quarantine_reasons"))
    assert (len(reasons), sum(int(row["n"]) for row in reasons)) == (
        5,
        quarantine_df.count(),
    )


def test_rerun_overwrites_each_figure_table(spark, odd_dir, results):
    exposure.storm_report(spark, odd_dir, results.folder)
    exposure.storm_report(spark, odd_dir, results.folder, range(2007, 2008))
    report_dir = Path(results.path("storm_report"))
    replaced_tables = {path.name for path in (report_dir / "_replaced").iterdir()}
    assert len(replaced_tables) == 4
    assert {path.name for path in report_dir.iterdir()} == {
        *replaced_tables,
        "_replaced",
    }
    figure_df = spark.read.parquet(results.path("storm_report/by_year_category"))
    assert {row.period for row in figure_df.collect()} == {2007}
    assert len(read_csv_rows(results.path("checks/storm_report_distinct_values"))) == 2


def test_rate_map_reports_unmatched_names(spark, odd_dir, results):
    maps.crude_rate_map(spark, odd_dir, results.folder)
    stages = run_sql(BOUNDARY_NAME_GAPS_SQL, odd_dir)["stage"].to_pylist()
    reported_rows = read_csv_rows(results.path("checks/unmapped_names"))
    assert len(reported_rows) == stages.count("before_aliases")


@pytest.mark.parametrize("job", [cleaning.cleaning_run, cleaning.study_run])
def test_missing_inputs_are_reported_before_any_write(spark, tmp_path, results, job):
    winds = arrow_table("storm_winds", []).drop_columns("vmax_sust")
    pq.write_table(winds, tmp_path / "storm_winds.parquet")
    with pytest.raises(
        InputError, match="lacks the columns vmax_sust; table boundaries is absent"
    ):
        job(spark, str(tmp_path), results.folder)
    assert not Path(results.folder).exists()


@pytest.mark.parametrize(
    "query", [exposure.monthly_exposure, updates.stream_exposure_alerts]
)
def test_missing_column_raises_instead_of_reading_as_null(spark, tmp_path, query):
    winds = arrow_table("storm_winds", []).drop_columns("vmax_sust")
    pq.write_table(winds, tmp_path / "storm_winds.parquet")
    with pytest.raises(InputError, match="lacks the columns vmax_sust"):
        query(spark, str(tmp_path))


@pytest.mark.parametrize("job", [temperature.monthly_temperature, cleaning.study_run])
def test_error_lists_years_missing_temperature_data(spark, odd_dir, results, job):
    with pytest.raises(InputError, match=r"\[2003, 2004\]"):
        job(spark, odd_dir, results.folder, range(2003, 2008))
    assert not Path(results.folder).exists()


def test_resumed_study_reruns_only_incomplete_or_stale_jobs(spark, odd_dir, results):
    def run(**options):
        jobs = cleaning.study_run(spark, odd_dir, results.folder, **options).collect()
        return {
            job: (count, list_data_files(location)) for job, count, location in jobs
        }

    with crashing(merging, "merge_cleaned", after=True):
        run()
    completed_job_files, interrupted_job_files = (
        list_data_files(results.path(job))
        for job in ("clean_outcome", "exposure_outcome_panel")
    )

    resumed = run()
    assert resumed["clean_outcome"][1] == completed_job_files
    assert resumed["exposure_outcome_panel"][1] != interrupted_job_files
    assert len(resumed) == 9
    for job, (count, _) in resumed.items():
        assert count == len(
            run_sql(get_reference_sql(all_queries()[job]), odd_dir)
        ), job

    resumed["sex_stratified_panel"][1][0].write_text("")
    repaired = run()
    assert [job for job in resumed if repaired[job] != resumed[job]] == [
        "sex_stratified_panel"
    ]

    year_filtered = run(years=range(2006, 2008))
    assert year_filtered["clean_exposure"][0] < resumed["clean_exposure"][0]
