"""Tests for XLSX workbook ingestion."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import StructType

from aftergale.sources.workbook import ingest_workbook
from tests.support.compare import assert_rows
from tests.support.workbook_files import build_sheet_row, build_workbook

HEADER = build_sheet_row("10-digit code", "Name", "2020 Population")


@pytest.fixture(scope="module")
def read(table):
    schema = StructType.fromDDL("code string, name string, people double")

    def read_records(content):
        files_df = table("file_name string, content binary", ("codes.xlsx", content))
        return ingest_workbook(files_df, schema).drop("file_name")

    return read_records


def test_parses_all_cell_types(read):
    shared_strings = (
        "<t>007</t>",
        "<r><t> Two</t></r><r><t> runs\t</t></r><rPh><t>reading aid</t></rPh>",
        "<t>a_x000D_\nb _x005F_x0041_ &amp;</t>",
    )
    content = build_workbook(
        HEADER,
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c><v>1.5E3</v></c></row>',
        '<row r="3"><c r="A3"><v>340000000</v></c><c r="C3" t="e"><v>#N/A</v></c></row>',
        '<row r="5"><c r="B5" t="s"><v>2</v></c><c r="C5" t="str"><f>A1</f><v>12</v></c></row>',
        build_sheet_row("NA", "  ", "unknown"),
        "<row/>",
        shared=shared_strings,
    )
    assert_rows(
        read(content),
        [
            (1, "007", "Two runs", 1500.0),
            (2, "340000000", None, None),
            (3, None, None, None),
            (4, None, "a\r\nb _x0041_ &", 12.0),
            (5, "NA", None, None),
            (6, None, None, None),
        ],
    )


def test_header_only_workbook_returns_no_rows(read):
    assert_rows(read(build_workbook("<row/>", HEADER)), [])


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (build_workbook(build_sheet_row("code", "name")), "has 2 columns instead of 3"),
        (
            build_workbook(HEADER, '<row><c r="AB2"><v>1</v></c></row>'),
            "has 28 columns instead of 3",
        ),
        (b"code,name,people", "not a zip file"),
    ],
    ids=["narrow", "wide", "other format"],
)
def test_invalid_workbook_fails_job(read, content, reason):
    with pytest.raises(
        PythonException, match=f"workbook codes.xlsx can't be read: .*{reason}"
    ):
        read(content).collect()
