"""Test that jobs minimise scans and shuffles when lookup tables are too large to broadcast."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import count_distinct

from aftergale.plans.context import Results
from aftergale.queries import cleaning, linkage, panels, quality, updates
from aftergale.sources.tables import Tables
from tests.support.inputs import append_input_file, wind, write_tables
from tests.support.sessions import LARGE_DATA_SETTINGS, get_physical_plan, settings


@pytest.fixture(autouse=True)
def large_data(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def count_passes(spark, monkeypatch):
    """Return a function that runs a job and counts scans per input table and stored CSV result."""
    accumulators, row_counts = {}, {}

    def instrument_reader(read):
        def read_and_count(instance, name, *args):
            df = read(instance, name, *args)
            rows_read = accumulators.setdefault(name, spark.sparkContext.accumulator(0))
            row_counts[name] = df.count()

            def count_rows(batches):
                for batch in batches:
                    rows_read.add(len(batch))
                    yield batch

            return df.mapInArrow(count_rows, df.schema)

        return read_and_count

    monkeypatch.setattr(Tables, "read", instrument_reader(Tables.read))
    monkeypatch.setattr(Results, "read_csv", instrument_reader(Results.read_csv))

    def run_job(job, folder):
        job(spark, folder)
        return Counter(
            {name: acc.value / row_counts[name] for name, acc in accumulators.items()}
        )

    return run_job


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (cleaning.clean_outcome, {"death_counts": 2}),
        (panels.calendar_exposure_panel, {"death_counts": 2, "storm_winds": 2}),
        (
            panels.exposure_outcome_panel,
            {"death_counts": 2, "clean_outcome": 1, "clean_exposure": 1},
        ),
    ],
)
def test_records_are_scanned_once_for_hot_keys_and_once_for_join(
    count_passes, odd_dir, job, expected
):
    scan_counts = count_passes(job, odd_dir)
    assert {name: scan_counts[name] for name in expected} == expected


def test_cleaning_stage_computes_code_counts_once(count_passes, odd_dir):
    assert count_passes(cleaning.cleaning_run, odd_dir)["death_counts"] == 3


@pytest.mark.parametrize(
    "job", [panels.same_month_exposure, panels.calendar_exposure_panel]
)
def test_name_and_exposure_joins_shuffle_death_rows_once(
    spark, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(Results, "store_csv", lambda results, name, panel: panel)
    exchanges = re.findall(
        r"\(\d+\) Exchange\nInput.*", get_physical_plan(job(spark, odd_dir))
    )
    assert sum("deaths#" in exchange for exchange in exchanges) == 1


def test_unnamed_row_count_aggregates_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(quality.unnamed_row_count(spark, odd_dir))
    assert re.search(r"death_counts.parquet\]\n.*\n\n\(\d+\) HashAggregate", plan)


def test_salted_join_prunes_unused_columns(spark, odd_dir):
    plan = get_physical_plan(linkage.name_overlap(spark, odd_dir))
    assert "_salt" in plan
    assert "ReadSchema: struct<adm2_id:string,date_time_max_wind:timestamp_ntz>" in plan
    assert "vmax_sust" not in plan


def test_stream_salts_hot_keys_detected_in_latest_files(spark, tmp_path, results):
    folder = write_tables(tmp_path / "input", boundaries=[("hot", "Alder", None)])
    for _ in range(8):
        records = [
            wind("T", unit, "2010-07-01", 5.0) for unit in ["cool", *["hot"] * 200]
        ]
        append_input_file(folder, "storm_winds", records)
    cleaned = updates.stream_clean_exposure(spark, folder, results.folder)
    file_counts = dict(
        cleaned.groupBy("adm2_id").agg(count_distinct("_metadata.file_name")).collect()
    )
    assert file_counts["cool"] == 1 < file_counts["hot"]
