"""Tests for ingesting single and yearly RDS data frames. Corrupt files are synthetic test data."""

import bz2
import lzma
from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from aftergale.errors import InputError
from aftergale.plans.ingest import (
    audit_temperature_files,
    ingest_deaths,
    ingest_temperatures,
)
from aftergale.queries import ingest
from aftergale.sources.cells import CHUNK_ROWS
from aftergale.sources.csv_tables import scan_csv
from aftergale.sources.rds import ingest_rds
from aftergale.sources.schemas import TABLES
from aftergale.sources.yearly import read_yearly_files, scan_yearly
from tests.support import rds_files as r
from tests.support.compare import assert_rows, read_csv_rows
from tests.support.inputs import INF, NAN

YEARS = [2010, 2011]


@pytest.fixture(scope="module")
def decode(table):
    def decode_files(schema, *contents):
        files_df = table(
            TABLES["death_files"], *((str(i), data) for i, data in enumerate(contents))
        )
        return ingest_rds(files_df, StructType.fromDDL(schema)).records.drop(
            "file_name"
        )

    return decode_files


def test_decodes_all_column_types_and_missing_values(decode):
    frame = r.frame(
        3,
        at=r.doubles(1_277_964_000.5, None, INF, classes=("POSIXct", "POSIXt")),
        whole=r.integers(-7, None, 0),
        real=r.doubles(0.1, None, NAN),
        text=r.strings(" Peña ", None, "NA"),
        truth=r.logicals(True, None, False),
        label=r.factor("b", None, "a"),
        day=r.dates(date(1969, 12, 31), None, date(2012, 2, 29)),
    )
    schema = """whole int, real double, text string, truth boolean, label string, day date,
        at timestamp_ntz, absent string"""
    timestamp = datetime(2010, 7, 1, 6, 0, 0, 500_000)
    expected = [
        (1, -7, 0.1, " Peña ", True, "b", date(1969, 12, 31), timestamp, None),
        (2, *[None] * 8),
        (3, 0, None, "NA", False, "a", date(2012, 2, 29), None, None),
    ]
    payloads = [
        r.rds(frame, version, compress)
        for version in (2, 3)
        for compress in (True, False)
    ]
    assert_rows(decode(schema, *payloads), expected * 4)


def test_casts_values_to_schema_types(decode):
    frame = r.frame(
        2,
        count=r.doubles(3.0, 3.5),
        year=r.factor("2010", "unknown"),
        code=r.integers(12, 340_000_000),
        day=r.strings("2010-07-01", "2010-02-30"),
        name=r.strings("Peña", "", encoding="latin-1"),
    )
    assert_rows(
        decode(
            "count bigint, year int, code string, day date, name string", r.rds(frame)
        ),
        [
            (1, 3, 2010, "12", date(2010, 7, 1), "Peña"),
            (2, None, None, "340000000", None, ""),
        ],
    )


def test_decodes_frame_with_altrep_vectors_and_row_names(decode):
    frame = r.frame(
        2,
        row_names=r.strings("first", "second"),
        run=r.sequence(5, 2),
        sorted=r.altrep_wrapper("wrap_real", r.doubles(1.0, 2.5)),
        pasted=r.altrep_wrapper("deferred_string", r.integers(10, None)),
    )
    assert_rows(
        decode("run int, sorted double, pasted string", r.rds(frame)),
        [(1, 5, 1.0, "10"), (2, 6, 2.5, None)],
    )


def test_64_bit_integers_preserve_precision(decode):
    numbers = [0, 7, -1, 2**62 + 1, None]
    column = r.long_integers(*numbers)
    content = r.rds(r.frame(5, deaths=column, code=column, people=column))
    expected = [(i + 1, x, str(x), float(x)) for i, x in enumerate(numbers[:-1])]
    records_df = decode("deaths bigint, code string, people double", content)
    assert_rows(records_df, [*expected, (5, None, None, None)], tolerance=0)


def test_formula_attribute_does_not_affect_decoded_data(decode):
    formula = r.formula("deaths", "sex", r.environment(weights=r.doubles(1.5)))
    deaths = r.integers(4, 5, attributes={"terms": formula})
    # The second factor refers to a symbol by a reference index that also counts environments.
    content = r.rds(
        r.frame(2, deaths=deaths, sex=r.factor("F", "M"), age=r.factor("0", "65"))
    )
    expected = [(1, 4, "F", "0"), (2, 5, "M", "65")]
    assert_rows(decode("deaths int, sex string, age string", content), expected)


def test_preserves_row_order_across_chunks(decode):
    row_count = 2 * CHUNK_ROWS + 1
    records_df = decode(
        "n bigint", r.rds(r.frame(row_count, n=r.sequence(1, row_count)))
    )
    assert records_df.where("n = row_position").distinct().count() == row_count


def test_reports_rejected_files_with_reason(table, results):
    valid_rds = r.rds(r.frame(1, deaths=r.doubles(4), ADM2=r.strings("PH01")))
    files = {
        "good": valid_rds,
        "empty": r.rds(r.frame(0, deaths=r.doubles())),
        "cut": valid_rds[:-9],
        "vector": r.rds(r.doubles(1, 2)),
        "text": b"deaths\n4\n",
    }
    records_df = ingest_deaths(table(TABLES["death_files"], *files.items()), results)
    assert_rows(records_df, [("good", 1, "PH01", None, None, None, None, 4, None)])
    assert_rows(
        [
            row.values()
            for row in read_csv_rows(results.path("checks/rejected_death_files"))
        ],
        [
            ("cut", "the file is cut off"),
            ("vector", "the object is not a data frame"),
            ("text", "the file is not RDS of version 2 or 3 in XDR form"),
        ],
    )


@pytest.fixture
def yearly_sets(spark, tmp_path):
    columns = {
        "ID_2": r.strings("G"),
        "NAME_2": r.strings("Alder"),
        "t2m": r.doubles(25.0),
    }
    valid_rds = r.rds(r.frame(1, **columns, date=r.dates(date(2010, 7, 1))))
    reordered_rds = r.rds(r.frame(1, date=r.strings("2011-07-01"), ID_2=r.strings("G")))
    files = {
        "whole set/t_2010.rds": valid_rds,
        "whole set/t_2011.rds": reordered_rds,
        "whole set/t_2012.rds": b"not asked for",
        "short/t_2010.rds": valid_rds,
        "broken/t_2010.rds": valid_rds[:30],
        "broken/t_2011.rds": valid_rds,
    }
    for name, content in files.items():
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_bytes(content)
    return read_yearly_files(spark, f"{tmp_path}/raw/*/t_{{year}}.rds", YEARS)


def test_audit_reports_status_per_folder_and_year(yearly_sets):
    audit_rows = audit_temperature_files(yearly_sets, YEARS).collect()
    assert_rows(
        [(folder.rpartition("/")[2], *rest) for folder, *rest in audit_rows],
        [
            ("whole set", 2010, "ok", 1, "ID_2,NAME_2,t2m,date"),
            ("whole set", 2011, "columns_missing", 1, "date,ID_2"),
            ("short", 2010, "ok", 1, "ID_2,NAME_2,t2m,date"),
            ("short", 2011, "absent", None, None),
            ("broken", 2010, "unreadable", None, None),
            ("broken", 2011, "ok", 1, "ID_2,NAME_2,t2m,date"),
        ],
    )


def test_ingests_only_complete_yearly_sets(yearly_sets, results):
    assert_rows(
        ingest_temperatures(yearly_sets, results, YEARS).drop("folder"),
        [
            (2010, 1, "G", "Alder", date(2010, 7, 1), 25.0),
            (2011, 1, "G", None, date(2011, 7, 1), None),
        ],
    )
    rejected = read_csv_rows(results.path("checks/refused_temperature_folders"))
    assert_rows(
        [
            (row["folder"].rpartition("/")[2], row["file_year"], row["status"])
            for row in rejected
        ],
        [("short", "2011", "absent"), ("broken", "2010", "unreadable")],
    )


def test_audit_and_ingest_reject_mismatched_column_lengths(table, results):
    ragged_rds = r.rds(r.frame(2, ID_2=r.strings("G", "G"), t2m=r.doubles(25.0)))
    files_df = table(TABLES["temperature_files"], ("a/2010.rds", "a", 2010, ragged_rds))
    assert_rows(
        audit_temperature_files(files_df, [2010]),
        [("a", 2010, "unreadable", None, None)],
    )
    assert ingest_temperatures(files_df, results, [2010]).isEmpty()


def test_scan_yearly_unions_by_name_and_requires_all_years(spark, tmp_path):
    (tmp_path / "2010.csv").write_text("id,t2m\nG,25\n")
    (tmp_path / "2011.csv").write_text("t2m,id\n26,H\n")

    def scan(years):
        return scan_yearly(
            spark, f"{tmp_path}/{{year}}.csv", years, lambda p: scan_csv(spark, p)
        )

    assert_rows(scan(YEARS), [("G", 25.0, 2010), ("H", 26.0, 2011)])
    with pytest.raises(InputError, match=r"\[2009, 2012\]"):
        scan(range(2009, 2013))


def test_ingested_temperature_row_counts_match_audit(spark, medium_dir):
    audit_rows = ingest.yearly_file_audit(spark, medium_dir).collect()
    rejected_folders = {row.folder for row in audit_rows if row.row_count is None}
    row_counts = [
        (row.folder, row.file_year, row.row_count)
        for row in audit_rows
        if row.row_count
    ]
    assert rejected_folders
    ingested_df = ingest.yearly_temperature_ingest(spark, medium_dir)
    accepted_counts = [
        entry for entry in row_counts if entry[0] not in rejected_folders
    ]
    assert_rows(ingested_df.groupBy("folder", "file_year").count(), accepted_counts)
    all_readings_df = ingest.all_delivered_readings(spark, medium_dir)
    study_period_df = all_readings_df.where("file_year BETWEEN 2006 AND 2022")
    assert_rows(study_period_df.groupBy("folder", "file_year").count(), row_counts)


def test_ingested_death_records_pass_data_quality_checks(spark, medium_dir):
    records_pdf = ingest.death_rds_ingest(spark, medium_dir).toPandas()
    assert set(records_pdf["sex"].dropna()) == {"Female", "Male"}
    assert records_pdf["adm2"].dropna().str.fullmatch(r"PH\d{9}").all()
    assert not records_pdf.duplicated(["file_name", "row_position"]).any()
