"""Tests that streaming matches batch results regardless of batching, arrival order or restarts."""

import os
import random

import pytest

from aftergale.queries import updates
from aftergale.sources.tables import Tables
from aftergale.storage import filesystem
from aftergale.streaming.exposure import alerts_job, clean_exposure_job
from tests.support.compare import assert_matches_sql, assert_rows, get_reference_sql
from tests.support.faults import crashing
from tests.support.inputs import (
    append_input_file,
    area_code_row,
    edge_case_rows,
    report,
    wind,
    write_tables,
)

STREAMED_TABLES = ("storm_winds", "death_counts", "daily_temperature")
ALDER_INPUTS = {
    "boundaries": [("S", "Alder", None)],
    "area_codes": [area_code_row("1", "Alder")],
}


@pytest.fixture
def arrivals(tmp_path):
    """Return a generator that appends three batches, yielding the input folder after each."""
    rows = edge_case_rows()
    shuffled = {
        name: random.Random(0).sample(rows[name], len(rows[name]))
        for name in STREAMED_TABLES
    }
    folder = write_tables(
        tmp_path / "input", **{**rows, **dict.fromkeys(STREAMED_TABLES, [])}
    )

    def append_batches():
        for batch_index in range(3):
            for name in STREAMED_TABLES:
                append_input_file(folder, name, shuffled[name][batch_index::3])
            yield folder

    return append_batches()


@pytest.mark.parametrize(
    ("query", "dies_after_commit"),
    [
        (updates.stream_monthly_exposure, True),
        (updates.stream_monthly_exposure, False),
        (updates.stream_exposure_alerts, True),
        (updates.stream_exposure_alerts, False),
        (updates.stream_monthly_temperature, False),
        (updates.stream_regional_crude_rates, True),
        (updates.stream_deaths_after_exposure, False),
    ],
)
def test_mid_batch_crash_preserves_exactly_once_results(
    spark, arrivals, results, query, dies_after_commit
):
    query(spark, next(arrivals), results.folder)
    with crashing(filesystem, "publish_text", after=dies_after_commit):
        query(spark, next(arrivals), results.folder)
    folder = next(arrivals)
    assert_matches_sql(
        query(spark, folder, results.folder), get_reference_sql(query), folder
    )


def test_clean_exposure_job_resumes_across_micro_batches(spark, arrivals, results):
    for folder in arrivals:
        tables = Tables(spark, folder)
        wind_stream = tables.stream("storm_winds", batch_bytes=1)
        cleaned_df = clean_exposure_job(
            wind_stream, tables.boundaries, results.folder
        ).catch_up()
    assert_matches_sql(cleaned_df, updates.STREAM_CLEAN_EXPOSURE_SQL, folder)


def test_running_stream_emits_one_alert_per_threshold_reached(spark, tmp_path, results):
    folder = write_tables(tmp_path / "input")
    job = alerts_job(Tables(spark, folder).stream("storm_winds"), results.folder)
    streaming_query = job.start("100 milliseconds")
    try:
        for speed, thresholds in [
            (5.0, []),
            (20.0, [34]),
            (20.0, [34]),
            (40.0, [34, 64]),
        ]:
            append_input_file(
                folder, "storm_winds", [wind("T", "S", "2010-07-01", speed)]
            )
            streaming_query.processAllAvailable()
            assert_rows(job.read(), [("T", "S", knots) for knots in thresholds])
    finally:
        streaming_query.stop()


def test_processes_file_with_old_modification_time(spark, tmp_path, results):
    folder = write_tables(
        tmp_path / "input", storm_winds=[wind("new", "S", "2020-07-01", 20.0)]
    )
    updates.stream_exposure_alerts(spark, folder, results.folder)
    append_input_file(
        folder, "storm_winds", [wind("archived", "S", "2010-07-01", 20.0)]
    )
    os.utime(f"{folder}/storm_winds.parquet/part-2.parquet", (1e9, 1e9))
    alerts_df = updates.stream_exposure_alerts(spark, folder, results.folder)
    assert_rows(alerts_df, [("new", "S", 34), ("archived", "S", 34)])


def test_late_arriving_record_updates_exposure_flags_in_later_year(
    spark, tmp_path, results
):
    folder = write_tables(tmp_path / "input", **ALDER_INPUTS)
    for record, flags in [
        (wind("calm", "S", "2012-07-01", 5.0), (0, 0)),
        (wind("late storm", "S", "2010-01-01", 40.0), (1, 1)),
        (wind("late calm", "S", "2011-03-01", 5.0), (0, 1)),
    ]:
        append_input_file(folder, "storm_winds", [record])
        july_df = updates.stream_monthly_exposure(spark, folder, results.folder).filter(
            "year = 2012"
        )
        assert_rows(
            july_df.select("cyclone_exposure_1month", "cyclone_exposure_3month"),
            [flags],
        )


@pytest.mark.parametrize("order", [1, -1], ids=["winds first", "deaths first"])
def test_stream_join_is_independent_of_arrival_order(spark, tmp_path, results, order):
    folder = write_tables(tmp_path / "input", **ALDER_INPUTS)
    first, second = [
        (
            "storm_winds",
            [wind("T", "S", "2022-12-31", speed) for speed in (20.0, 40.0)],
        ),
        ("death_counts", [report("PH1", 2023, 1, 7)] * 2),
    ][::order]
    for batch, expected in [
        (first, []),
        (second, [("Alder", 2023, 1, 77.7536, 2, 14)]),
    ]:
        append_input_file(folder, *batch)
        assert_rows(
            updates.stream_deaths_after_exposure(spark, folder, results.folder),
            expected,
        )
