"""End-to-end CLI tests, from raw files to stored results."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import PythonException

from aftergale.cli import main, year_span
from aftergale.plans.context import Study
from aftergale.plans.incremental import IncrementalSexPanel, upsert_death_reports
from aftergale.queries import updates
from aftergale.queries.catalogue import all_queries
from tests.support import rds_files as r
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.inputs import edge_case_rows, write_tables
from tests.support.workbook_files import build_sheet_row, build_workbook

DISTRICT = "NCR, Fourth District"


@pytest.fixture
def raw_options(tmp_path):
    """Write synthetic raw files for one unit that needs the default name override and alias."""
    deaths = r.frame(
        1,
        ADM2=r.strings("PH137600000"),
        year=r.doubles(2010),
        month=r.integers(7),
        deaths=r.integers(12),
        population=r.doubles(4000),
    )
    readings = r.frame(
        1,
        ID_2=r.strings("G"),
        NAME_2=r.strings(DISTRICT),
        date=r.dates(date(2010, 7, 9)),
        t2m=r.doubles(28.5),
    )
    feature = {"properties": {"shapeID": "S", "shapeName": DISTRICT}, "geometry": None}
    winds_csv = (
        "storm_id,ADM2_id,date_time_max_wind,vmax_sust\nT,S,2010-07-13 18:00:00,40\n"
    )
    contents = {
        "deaths.rds": r.rds(deaths),
        "winds.csv": winds_csv.encode(),
        "register.xlsx": build_workbook(
            build_sheet_row(*"ABCDEFGHIJ"), build_sheet_row("1", "Elsewhere", "2")
        ),
        "boundaries.geojson": json.dumps({"features": [feature]}).encode(),
        "temperature.{year}.rds": r.rds(readings),
    }
    for name, content in contents.items():
        (tmp_path / name.format(year=2010)).write_bytes(content)
    return [f"--{name.partition('.')[0]}={tmp_path / name}" for name in contents]


def test_builds_panel_from_raw_files(spark, tmp_path, raw_options):
    tables_dir = tmp_path / "tables"
    output_dir = tmp_path / "output"
    io_options = [f"--input={tables_dir}", f"--output={output_dir}"]
    assert (
        main(["import", *raw_options, f"--output={tables_dir}", "--years=2010"], spark)
        == 0
    )
    assert (
        main(["run", "panel_with_temperature", *io_options, "--years=2010"], spark) == 0
    )
    assert main(["run", "unit_crude_rates", *io_options], spark) == 0
    assert main(["load-temperature", "2010", *io_options], spark) == 0
    assert main(["load-temperature", "2011", *io_options], spark) == 1

    panel_df = spark.read.parquet(f"{output_dir}/panel_with_temperature")
    assert_rows(
        panel_df.select(
            "adm2_merge_key", "deaths", "cyclone_exposure_1month", "mean_temp_c"
        ),
        [(DISTRICT, 12, 1, 28.5)],
    )
    assert_rows(
        spark.read.parquet(f"{output_dir}/unit_crude_rates").select("cdr_1000"),
        [(3.0,)],
    )
    assert list(output_dir.glob("temperature_by_file/**/*.parquet"))


def test_import_overwrites_only_tables_with_readable_sources(
    spark, tmp_path, raw_options
):
    study = Study(spark, str(tmp_path / "tables"))
    command = ["import", f"--output={study.folder}"]
    register_option = next(
        option for option in raw_options if option.startswith("--register")
    )
    (tmp_path / "aliases.csv").write_text("to_name,from_name\nBirch,Old Birch\n")
    assert main([*command, f"--aliases={tmp_path}/aliases.csv"], spark) == 0
    assert main([*command, register_option], spark) == 0

    (tmp_path / "register.xlsx").write_bytes(
        build_workbook(build_sheet_row("too", "narrow"))
    )
    with pytest.raises(PythonException, match="has 2 columns instead of 10"):
        main([*command, register_option], spark)
    assert_rows(study.gazetteer.aliases, [("Old Birch", "Birch")])
    assert_rows(study.gazetteer.register.select("name"), [("Elsewhere",)])


@pytest.mark.parametrize(
    ("file", "table_name"),
    [
        ("deaths.rds", "death_counts"),
        ("winds.csv", "storm_winds"),
        ("boundaries.geojson", "boundaries"),
    ],
)
def test_corrupt_files_do_not_overwrite_table(
    spark, tmp_path, raw_options, file, table_name
):
    study = Study(spark, str(tmp_path / "tables"))
    source_option = next(option for option in raw_options if option.endswith(file))
    command = ["import", source_option, f"--output={study.folder}"]
    assert main(command, spark) == 0
    # Truncate the file to make it unreadable.
    for length in (5, 0):
        (tmp_path / file).write_bytes((tmp_path / file).read_bytes()[:length])
        assert main(command, spark) == 1
    assert study.read(table_name).count() == 1


def test_import_preserves_strata_and_parses_iso_timestamps(spark, tmp_path):
    deaths_by_age = r.frame(
        3, age_group=r.factor("0-14", "15-64", "65+"), deaths=r.integers(2, 10, 30)
    )
    (tmp_path / "deaths.rds").write_bytes(r.rds(deaths_by_age))
    (tmp_path / "winds.csv").write_text("date_time_max_wind\n2010-07-13T18:00\n")
    study = Study(spark, str(tmp_path / "tables"))
    source_options = [
        f"--deaths={tmp_path}/deaths.rds",
        f"--winds={tmp_path}/winds.csv",
    ]
    assert main(["import", *source_options, f"--output={study.folder}"], spark) == 0
    upserted_df = updates.death_reports_upsert(spark, study.folder)
    assert_rows(
        upserted_df.select("age_group", "deaths"),
        [("0-14", 2), ("15-64", 10), ("65+", 30)],
    )
    assert_rows(
        study.winds.select("date_time_max_wind"), [(datetime(2010, 7, 13, 18),)]
    )


def test_deliver_merges_late_records_into_full_input_idempotently(
    spark, tmp_path, odd_dir, results
):
    rows = edge_case_rows()
    late_rows = {name: rows[name][:30] for name in ("death_counts", "storm_winds")}
    input_dir = write_tables(
        tmp_path / "input", **rows | {name: rows[name][30:] for name in late_rows}
    )
    late_dir = write_tables(tmp_path / "late", **late_rows)
    io_options = [f"--input={input_dir}", f"--output={results.folder}"]
    for _ in range(2):
        assert (
            main(
                ["deliver", "before 2022", f"--records={late_dir}", *io_options], spark
            )
            == 0
        )
    assert main(["run", "panel_late_refresh", *io_options], spark) == 0
    panel_df = IncrementalSexPanel(Study(spark, input_dir), results).read()
    assert_matches_sql(panel_df, updates.PANEL_LATE_REFRESH_SQL, odd_dir)
    assert_matches_sql(
        upsert_death_reports(results, {}), updates.DEATH_REPORTS_UPSERT_SQL, odd_dir
    )


@pytest.mark.parametrize(
    "query", ["cleaning_run", "storm_footprints", "stream_exposure_alerts"]
)
def test_missing_input_exits_with_error_message(spark, tmp_path, capsys, query):
    assert (
        main(["run", query, f"--input={tmp_path}", f"--output={tmp_path}"], spark) == 1
    )
    assert "table storm_winds is absent" in capsys.readouterr().err


def test_list_prints_one_line_per_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_year_span_parsing():
    assert (year_span("2006-2022"), year_span("2010")) == (
        range(2006, 2023),
        range(2010, 2011),
    )
    with pytest.raises(ValueError, match="2022-2006"):
        year_span("2022-2006")
