"""Tests for CSV ingestion, export and round trips. Malformed records are synthetic."""

import csv
import io
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from aftergale.errors import InputError
from aftergale.plans.ingest import ingest_winds
from aftergale.queries.ingest import csv_type_guess, wind_csv_ingest
from aftergale.queries.records import parsed_wind_timestamps
from aftergale.sources.csv_files import ingest_csv, infer_column_types
from aftergale.sources.csv_tables import scan_csv, overwrite_csv, read_stored_csv
from aftergale.sources.files import read_files
from aftergale.sources.schemas import TABLES, build_string_schema
from tests.support.compare import assert_rows, read_csv_rows
from tests.support.inputs import EDGE_CASE_STRINGS, INF, NAN
from tests.support.sessions import settings

SIX_AM = datetime(2010, 7, 1, 6)


def read_reference_columns(content):
    """Parse content with Python's csv module and return the values keyed by column name."""
    header, *records = filter(
        None, csv.reader(io.StringIO(content.lstrip("\ufeff"), newline=""))
    )
    padded = [
        [field.strip(" ") for field in record] + [""] * len(header)
        for record in records
    ]
    return {
        name: [None if record[i] in ("", "NA") else record[i] for record in padded]
        for i, name in enumerate(header)
    }


def plain_time(text):
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ"):
        try:
            return datetime.strptime(text or "", fmt)
        except ValueError:
            continue
    return None


def parse_iso_timestamp(text):
    try:
        timestamp = datetime.fromisoformat((text or "").replace("/", "-"))
    except ValueError:
        return None
    return timestamp.replace(tzinfo=None) - (timestamp.utcoffset() or timedelta())


def parse_number(text):
    try:
        return None if text == "NaN" else float(text or "")
    except ValueError:
        return None


@pytest.fixture(scope="module")
def delivered(medium_dir):
    files = pq.read_table(f"{medium_dir}/wind_files.parquet").to_pylist()
    return {
        file["file_name"]: read_reference_columns(file["content"]) for file in files
    }


def test_ingestion_matches_reference_reader(spark, medium_dir, delivered):
    expected = []
    for name, columns in delivered.items():
        for record in (dict(zip(columns, values)) for values in zip(*columns.values())):
            raw_time = record.get("date_time_max_wind")
            raw_speed = record.get("vmax_sust")
            ids = record.get("storm_id"), record.get("ADM2_id")
            expected.append((name, *ids, plain_time(raw_time), parse_number(raw_speed)))
    assert_rows(wind_csv_ingest(spark, medium_dir), expected)
    timestamps = parsed_wind_timestamps(spark, medium_dir).collect()
    assert sum(count for _, count, _ in timestamps) == len(expected)
    assert all(
        ts == (plain_time(text) or parse_iso_timestamp(text))
        for text, _, ts in timestamps
    )


def test_inferred_types_match_reference_reader(spark, medium_dir, delivered):
    def infer_type(values):
        numbers = [
            value
            for value in values
            if value == "NaN" or parse_number(value) is not None
        ]
        if numbers == values and not any(re.match(r"0\d", value) for value in values):
            return "double" if values else "empty"
        return "timestamp" if all(map(plain_time, values)) else "string"

    expected = [
        (
            name,
            position,
            column,
            len(non_null := list(filter(None, values))),
            infer_type(non_null),
        )
        for name, columns in delivered.items()
        for position, (column, values) in enumerate(columns.items(), 1)
    ]
    assert_rows(csv_type_guess(spark, medium_dir), expected)


def test_ingests_irregular_files_and_reports_malformed_records(
    spark, tmp_path, results
):
    input_dir = tmp_path / "winds"
    input_dir.mkdir()
    lines = [
        "\ufeffnote,vmax_sust,ADM2_id,date_time_max_wind,storm_id",
        '"two\r\nlines, ""quoted""", 1e1 , "007" ,2010-07-01T06:00:00Z," A ""1"" "',
        "",
        '5" of rain,NaN,"NA",2010-07-01 06:00:00,B',
        "short,calm",
        ",-.5,,2010-02-30 06:00:00,C,surplus",
    ]
    (input_dir / "untidy.csv").write_bytes("\r\n".join(lines).encode())
    (input_dir / "narrow.csv").write_text("storm_id\nD\nD\n")
    (input_dir / "header.csv").write_text("storm_id,vmax_sust\n")
    assert_rows(
        ingest_winds(read_files(spark, str(input_dir)), results).drop("file_name"),
        [
            ('A "1"', "007", SIX_AM, 10.0),
            ("B", None, SIX_AM, None),
            (None, None, None, None),
            ("C", None, None, -0.5),
            *[("D", None, None, None)] * 2,
        ],
    )
    malformed_rows = read_csv_rows(results.path("checks/flawed_wind_records"))
    assert sorted(
        (row["record_position"], row["problem"]) for row in malformed_rows
    ) == [
        ("4", "wrong field count; unreadable vmax_sust"),
        ("5", "wrong field count; unreadable date_time_max_wind"),
    ]


def test_long_fields_and_records_are_not_truncated(table):
    text = 'a "quoted" line,\n' * 20_000 + "end"
    content = 'text\n"' + text.replace('"', '""') + '"' + ",x" * 50_000
    df = ingest_csv(
        table(TABLES["wind_files"], ("f", content)), build_string_schema("text")
    )
    assert_rows(df.select("text"), [(text,)])


def test_large_file_is_parsed_across_partitions(table):
    content = "n,note\n" + "".join(f'{n},"a,b"\n' for n in range(1, 100_001))
    files_df = table(
        TABLES["wind_files"], ("f", content), *((str(n), "n\n") for n in range(50))
    )
    df = ingest_csv(files_df, build_string_schema("n"))
    row_counts = (
        df.filter("n = record_position").groupBy(spark_partition_id()).count().collect()
    )
    assert sum(count for _, count in row_counts) == 100_000
    assert max(count for _, count in row_counts) < 100_000 / 8


def test_type_inference_considers_every_value(table):
    content = (
        "code,speed,time,blank,mixed\n01,0.5,2010-07-01 06:00:00,NA,1\n10,NaN,,,x\n"
    )
    files_df = table(
        TABLES["wind_files"], ("full", content), ("bare", "only\n"), ("void", "")
    )
    assert_rows(
        infer_column_types(files_df),
        [
            ("full", 1, "code", 2, "string"),
            ("full", 2, "speed", 2, "double"),
            ("full", 3, "time", 1, "timestamp"),
            ("full", 4, "blank", 0, "empty"),
            ("full", 5, "mixed", 2, "string"),
            ("bare", 1, "only", 0, "empty"),
        ],
    )


def test_round_trip_preserves_values(spark, table, tmp_path):
    schema = StructType.fromDDL(
        "text string, number double, time timestamp_ntz, last string"
    )
    rows = [(text, 0.1 + 0.2, SIX_AM, text) for text in EDGE_CASE_STRINGS]
    rows += [
        (None,) * 4,
        ("x", -INF, datetime(2010, 3, 14, 2, 30, 0, 1), "x" * 100_000),
    ]
    overwrite_csv(table(schema, *rows), str(tmp_path))
    assert_rows(read_stored_csv(spark, str(tmp_path), schema), rows, tolerance=0)


def test_export_writes_standard_csv_and_overwrites_existing_output(table, tmp_path):
    rows = [('say "a,b"\nnow', 1.5), (None, NAN), ("back\\slash", None)]
    for _ in range(2):
        overwrite_csv(
            table("text string, number double", *rows).repartition(3), str(tmp_path)
        )
    assert_rows(
        [(row["text"], row["number"]) for row in read_csv_rows(tmp_path)],
        [('say "a,b"\nnow', "1.5"), ("NA", "NA"), ("back\\slash", "NA")],
    )


def test_scan_infers_types_and_preserves_leading_zeros(spark, tmp_path):
    lines = [
        "\ufeffcode,size,time,name",
        '012,1,2010-07-01T06:00:00Z," a,b "',
        "340, NA,,NA",
    ]
    path = Path(tmp_path, "other.csv")
    path.write_bytes("\r\n".join(lines).encode())
    inferred_df = scan_csv(spark, str(path))
    assert inferred_df.columns == ["code", "size", "time", "name"]
    assert_rows(inferred_df, [("012", 1.0, SIX_AM, "a,b"), ("340", None, None, None)])
    explicit_schema_df = scan_csv(
        spark, str(path), StructType.fromDDL("size int, code string")
    )
    assert_rows(explicit_schema_df, [(1, "012"), (None, "340")])
    with pytest.raises(InputError, match="lack the columns wind"):
        scan_csv(spark, str(path), build_string_schema("wind"))


def test_scan_reads_exported_csv_and_nulls_suffixed_numbers(spark, table, tmp_path):
    timestamp = datetime(2010, 7, 1, 6, 0, 0, 123_456)
    rows = [(timestamp, -INF, "1d"), (SIX_AM, 1e-7, "2f"), (None, 2.5, "3")]
    overwrite_csv(
        table("time timestamp_ntz, number double, text string", *rows), str(tmp_path)
    )
    schema = StructType.fromDDL("time timestamp_ntz, number double, text double")
    expected = [(timestamp, -INF, None), (SIX_AM, 1e-7, None), (None, 2.5, 3.0)]
    assert_rows(scan_csv(spark, str(tmp_path), schema), expected, tolerance=0)
    assert_rows(
        scan_csv(spark, str(tmp_path)).select("time"), [row[:1] for row in rows]
    )


def test_scan_splits_file_when_multiline_is_disabled(spark, tmp_path):
    path = Path(tmp_path, "large.csv")
    path.write_text("code\n" + "".join(f"{n:05d}\n" for n in range(5000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = scan_csv(spark, str(path), line_breaks=False)
        assert df.select(spark_partition_id()).distinct().count() > 2
        assert_rows(df, [(f"{n:05d}",) for n in range(5000)])
