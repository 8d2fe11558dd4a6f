"""Test the job that builds the panel from raw files. All files, valid or corrupt, are synthetic."""

from datetime import date, datetime

import pytest

from aftergale.cli import main
from aftergale.plans.context import Study
from aftergale.plans.raw_panel import build_panel_from_files
from aftergale.queries.ingest import death_rds_ingest
from aftergale.queries.panels import raw_files_panel
from aftergale.sources.schemas import TABLES
from tests.support import rds_files as r
from tests.support.compare import assert_rows, read_csv_rows
from tests.support.inputs import area_code_row, write_tables

WINDS_CSV = (
    "storm_id,ADM2_id,date_time_max_wind,vmax_sust\nT,S,2010-07-13 18:00:00,40\n"
)
PANEL_KEY_VECTORS = {
    "ADM2": r.strings("PH1"),
    "year": r.integers(2010),
    "month": r.integers(7),
}


@pytest.fixture
def lookups(tmp_path):
    tables = {
        "boundaries": [("S", "Alder", None)],
        "area_codes": [area_code_row("1", "Alder")],
    }
    return write_tables(tmp_path / "input", **tables)


def test_extra_columns_of_any_name_and_type_are_stored(spark, table, lookups, results):
    columns_a = {
        "provisional": r.logicals(False),
        "compiled": r.doubles(1_277_964_000.5, classes=("POSIXct", "POSIXt")),
        "age.group, years": r.factor("NA"),
        "Year": r.dates(date(2011, 2, 3)),
        "storm_count": r.integers(9),
        "mixed": r.logicals(True),
    }
    columns_b = {
        "storm_count": r.doubles(0.5),
        "mixed": r.strings("maybe"),
        "provisional": r.logicals(None),
    }
    extra_columns = {"a": columns_a, "b": columns_b, "c": {}}
    files = [
        (name, r.rds(r.frame(1, **PANEL_KEY_VECTORS, **columns)))
        for name, columns in extra_columns.items()
    ]
    deaths = table(TABLES["death_files"], *files, ("cut", b"X\n"))
    winds = table(
        TABLES["wind_files"], ("w", WINDS_CSV), ("letter", "Dear colleague,\n")
    )
    panel = build_panel_from_files(deaths, winds, Study(spark, lookups), results)

    expected_column_list = (
        "Year,age.group, years,compiled,mixed,provisional,storm_count"
    )
    assert_rows(
        panel.select(
            "file_name", "provisional", "compiled", "further_columns", "storm_count"
        ),
        [
            (
                "a",
                False,
                datetime(2010, 7, 1, 6, 0, 0, 500_000),
                expected_column_list,
                1,
            ),
            ("b", None, None, "mixed,storm_count", 1),
            ("c", None, None, None, 1),
        ],
    )
    column_names = ("age.group, years", "further_Year", "further_storm_count", "mixed")
    for result in ("clean_outcome", "exposure_outcome_panel"):
        assert_rows(
            [
                [row[name] for name in column_names]
                for row in read_csv_rows(results.path(result))
            ],
            [
                ("NA ", "2011-02-03", "9.0", "true"),
                ("NA", "NA", "0.5", "maybe"),
                ("NA",) * 4,
            ],
        )
    for source, name in (("death", "cut"), ("wind", "letter")):
        rejected = read_csv_rows(results.path(f"checks/rejected_{source}_files"))
        assert [row["file_name"] for row in rejected] == [name]


def test_source_without_readable_files_leaves_results_unchanged(
    spark, tmp_path, lookups, results
):
    contents = {
        "deaths": r.rds(r.frame(1, **PANEL_KEY_VECTORS)),
        "winds": WINDS_CSV.encode(),
    }
    folder_args = [f"--input={lookups}", f"--output={results.folder}"]
    command = [
        "panel-from-files",
        *(f"--{name}={tmp_path / name}" for name in contents),
        *folder_args,
    ]
    for corrupt_source, exit_code in [(None, 0), ("deaths", 1), ("winds", 1)]:
        for name, content in contents.items():
            (tmp_path / name).write_bytes(
                content[:5] if name == corrupt_source else content
            )
        assert main(command, spark) == exit_code
        for result in ("clean_outcome", "clean_exposure", "exposure_outcome_panel"):
            assert len(read_csv_rows(results.path(result))) == 1


def test_panel_contains_all_ingested_death_rows(spark, small_dir, empty_dir):
    deaths = death_rds_ingest(spark, small_dir)
    assert_rows(
        raw_files_panel(spark, small_dir).select(deaths.columns).distinct(), deaths
    )
    assert raw_files_panel(spark, empty_dir).isEmpty()
