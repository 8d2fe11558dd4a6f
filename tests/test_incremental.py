"""Tests for incremental loads with replayed, out-of-order and interrupted batches."""

from datetime import datetime
from pathlib import Path

import pytest

from aftergale.errors import InputError
from aftergale.plans.context import Study
from aftergale.plans.incremental import (
    IncrementalSexPanel,
    split_deliveries_at_year,
    load_temperature_years,
    upsert_death_reports,
)
from aftergale.queries import updates
from aftergale.sources.schemas import DEATH_COUNTS, STORM_WINDS, TABLES
from aftergale.sources.tables import Tables
from aftergale.storage import filesystem, versioned
from tests.support.compare import assert_matches_sql, assert_rows, get_reference_sql
from tests.support.faults import crashing
from tests.support.inputs import (
    append_input_file,
    area_code_row,
    report,
    wind,
    write_tables,
)


def test_upsert_handles_out_of_order_and_duplicate_batches(spark, odd_dir, results):
    batches = dict(
        reversed(split_deliveries_at_year(Tables(spark, odd_dir).deaths, 2022).items())
    )
    batches["sent again"] = batches["during 2022"]
    current_df = upsert_death_reports(results, batches)
    assert_matches_sql(current_df, updates.DEATH_REPORTS_UPSERT_SQL, odd_dir)


def test_upsert_resumes_from_first_uncommitted_batch(table, results):
    def make_batch(deaths, received):
        return table(DEATH_COUNTS, report("PH1", 2010, 1, deaths, received=received))

    def upsert(batches):
        return upsert_death_reports(results, batches).select("deaths", "received_at")

    first_df = make_batch(5, "2010-03-01")
    correction_df = make_batch(None, "2011-01-01")
    with crashing(
        filesystem, "publish_text", when=lambda *args: "correction" in args[-1]
    ):
        upsert({"first": first_df, "correction": correction_df})
    assert_rows(upsert({}), [(5, datetime(2010, 3, 1))])
    with pytest.raises(InputError, match="'first' has changed"):
        upsert({"first": make_batch(99, "2030-01-01"), "correction": correction_df})
    resumed_df = upsert({"first": first_df, "correction": correction_df})
    assert_rows(resumed_df, [(None, datetime(2011, 1, 1))])
    assert len([*Path(results.folder).rglob("_versions/*.json")]) == 2


@pytest.mark.parametrize(
    "job", [updates.death_reports_upsert, updates.panel_late_refresh]
)
def test_rerun_ingests_newer_rows_and_rejects_backdated_rows(
    spark, tmp_path, results, job
):
    reports = [report("PH1", 2012, 7, 4, received="2023-05-01")]
    input_dir = write_tables(tmp_path / "input", death_counts=reports)
    job(spark, input_dir, results.folder)
    newer_reports = [
        report("PH1", 2012, month, 9, received="2025-01-01") for month in (7, 8)
    ]
    append_input_file(input_dir, "death_counts", newer_reports)
    assert_matches_sql(
        job(spark, input_dir, results.folder), get_reference_sql(job), input_dir
    )
    append_input_file(
        input_dir, "death_counts", [report("PH1", 2012, 9, 1, received="2024-01-01")]
    )
    with pytest.raises(InputError, match="'after 2022' has changed"):
        job(spark, input_dir, results.folder)


@pytest.fixture
def merge(spark, table, tmp_path, results):
    """Merge a named batch into the stored panel, as a new run would, and return the panel."""
    lookup_dir = write_tables(
        tmp_path / "input",
        boundaries=[("A", "Alder", None), ("B", "Birch", None)],
        area_codes=[area_code_row("1", "Alder"), area_code_row("2", "Birch")],
    )

    def merge_batch(name, deaths=(), winds=()):
        panel = IncrementalSexPanel(Study(spark, lookup_dir), results)
        panel.merge(name, table(DEATH_COUNTS, *deaths), table(STORM_WINDS, *winds))
        return panel.read().drop("sex")

    return merge_batch


def test_late_arriving_batches_update_sums_and_subsequent_flags(merge):
    birch_row = ("Birch", 2012, 7, 0, 3, 1000.0)
    panel_df = merge(
        "first",
        [report("PH1", 2012, 7, 4), report("PH2", 2012, 7, 3)],
        [wind("T1", "A", "2010-01-01", 40.0), wind("T2", "A", "2012-07-01", 5.0)],
    )
    assert_rows(panel_df, [("Alder", 2012, 7, 1, 4, 1000.0), birch_row])
    panel_df = merge("calm month between", winds=[wind("T3", "A", "2011-01-01", 5.0)])
    assert_rows(panel_df, [("Alder", 2012, 7, 0, 4, 1000.0), birch_row])
    for _ in range(2):
        panel_df = merge("late report", [report("PH1", 2012, 7, None, 3000.0)])
        assert_rows(panel_df, [("Alder", 2012, 7, 0, None, 2000.0), birch_row])


def test_partially_merged_batch_is_not_visible_until_retried(merge):
    first_batch = [report("PH1", 2012, 7, 4)]
    merge("first", first_batch)
    late_batch = [report("PH1", 2012, 7, 1)], [wind("T", "A", "2012-07-01", 40.0)]
    with crashing(
        filesystem, "publish_text", when=lambda _, path, text: "cells" in path
    ):
        merge("late", *late_batch)
    assert_rows(merge("first", first_batch), [("Alder", 2012, 7, 0, 4, 1000.0)])
    assert_rows(merge("late", *late_batch), [("Alder", 2012, 7, 1, 5, 1000.0)])


def test_panel_refresh_rejects_changed_config_or_lookups(spark, tmp_path, results):
    input_dir = write_tables(
        tmp_path / "input", death_counts=[report("PH1", 2012, 7, 4)]
    )

    def refresh(**options):
        return updates.panel_late_refresh(
            spark, input_dir, results.folder, **options
        ).select("deaths")

    refresh()
    with pytest.raises(InputError, match="other study years"):
        refresh(years=range(2006, 2022))
    with pytest.raises(InputError, match="other cut-off"):
        refresh(cut_off=2021)
    assert_rows(refresh(), [(4,)])
    append_input_file(input_dir, "area_codes", [area_code_row("1", "Alder")])
    with pytest.raises(InputError, match="other lookups"):
        refresh()


def test_single_unit_batch_reads_only_its_bucket(merge, results, monkeypatch):
    monkeypatch.setattr(versioned, "FEWEST_BUCKETS", 101)
    merge("birch", [report("PH2", 2012, 7, 3)], [wind("T", "B", "2012-07-01", 5.0)])
    birch_files = {
        file: file.read_bytes() for file in Path(results.folder).rglob("part-*.parquet")
    }
    for file in birch_files:
        file.write_bytes(b"spoilt for this test, so that reading it would fail")
    merge("alder", [report("PH1", 2012, 7, 4)])
    storm_winds = [wind("T", "A", "2012-07-01", 40.0)]
    merge("storm", winds=storm_winds)
    for file, content in birch_files.items():
        file.write_bytes(content)
    expected = [("Alder", 2012, 7, 1, 4, 1000.0), ("Birch", 2012, 7, 0, 3, 1000.0)]
    assert_rows(merge("storm", winds=storm_winds), expected)


def test_temperature_load_atomically_overwrites_only_requested_years(table, results):
    def load(years, *readings):
        rows = [("G", "Alder", day, t2m, int(day[:4])) for day, t2m in readings]
        means_df = load_temperature_years(
            results, table(TABLES["daily_temperature"], *rows), years
        )
        return means_df.select("file_year", "month", "mean_temp_c")

    load(
        [2010, 2011, 2012],
        ("2010-01-01", 20.0),
        ("2011-01-01", 21.0),
        ("2012-01-01", 22.0),
    )
    with crashing(filesystem, "publish_text"):
        load([2010], ("2010-01-01", 99.0))
    reloaded_df = load([2011, 2012], ("2010-01-01", 99.0), ("2011-02-01", 31.0))
    assert_rows(reloaded_df, [(2010, 1, 20.0), (2011, 2, 31.0)])
