"""Tests that every R data frame column is ingested or reported unreadable in one decoding pass."""

import json
from datetime import date, datetime

from pyspark.sql.types import StructType

from aftergale.sources.cells import CHUNK_ROWS
from aftergale.sources.rds import (
    ingest_rds_all_columns,
    expand_extra_columns,
    get_unreadable_columns,
)
from tests.support import rds_files as r
from tests.support.compare import assert_rows
from tests.support.inputs import INF, NAN

FILES_SCHEMA = "file_name string, content binary"
DECLARED_SCHEMA = StructType().add("id", "integer")


def test_scalar_values_round_trip(table):
    numbers = [0.1 + 0.2, 5e-324, -INF, NAN]
    frame = r.frame(
        4,
        id=r.sequence(1, 4),
        day=r.dates(date(1969, 12, 31), date(2022, 2, 28), None, date(1, 1, 1)),
        flag=r.logicals(True, False, None, True),
        number=r.doubles(*numbers),
        time=r.doubles(0, 600.25, None, 1e300, classes=("POSIXct", "POSIXt")),
    )
    records_df, _ = expand_extra_columns(
        ingest_rds_all_columns(
            table(FILES_SCHEMA, ("a", r.rds(frame))), DECLARED_SCHEMA
        )
    )
    expected = [
        (1, date(1969, 12, 31), True, numbers[0], datetime(1970, 1, 1)),
        (
            2,
            date(2022, 2, 28),
            False,
            numbers[1],
            datetime(1970, 1, 1, 0, 10, 0, 250_000),
        ),
        (3, None, None, -INF, None),
        (4, date(1, 1, 1), True, None, None),
    ]
    assert_rows(records_df.drop("file_name", "row_position"), expected, tolerance=0)


def test_posixlt_values_are_converted_to_utc(table):
    # This local time occurs twice in New York, first during daylight saving time.
    ambiguous = datetime(2020, 11, 1, 1, 30)
    frame = r.frame(
        2,
        day=r.posixlt(datetime(2012, 2, 29), None),
        at_offset=r.posixlt(ambiguous, ambiguous, gmtoff=r.integers(3600, None)),
        in_zone=r.posixlt(
            ambiguous, ambiguous, zone="America/New_York", isdst=r.integers(1, 0)
        ),
        nowhere=r.posixlt(ambiguous, ambiguous, zone="No/Such_Place"),
    )
    files_df = table(FILES_SCHEMA, ("a", r.rds(frame)))
    records_df, _ = expand_extra_columns(
        ingest_rds_all_columns(files_df, StructType().add("day", "date"))
    )
    expected = [
        (date(2012, 2, 29), ambiguous.replace(hour=0), ambiguous.replace(hour=5)),
        (None, ambiguous, ambiguous.replace(hour=6)),
    ]
    assert_rows(records_df.select("day", "at_offset", "in_zone"), expected)
    assert json.loads(records_df.first().nowhere)["min"] == 30


def test_decodes_each_file_once_and_ingests_or_reports_every_column(spark, table):
    columns = [
        ("id", r.integers(1, 2)),
        ("note", r.strings("first", None)),
        ("id", r.integers(10, 20)),
        ("causes", r.listed(r.strings("A00", "B01"), r.null)),
        ("note", r.doubles(1.5, 2.5)),
        # Deliberately malformed: three values for two rows.
        ("ragged", r.integers(1, 2, 3)),
    ]
    num_rows = CHUNK_ROWS + 2
    large_frame = r.frame(
        num_rows, id=r.sequence(100, num_rows), note=r.sequence(100, num_rows)
    )
    frames = {
        "a": r.frame_from_pairs(2, columns),
        "b": large_frame,
        "c": r.frame(1, id=r.integers(3)),
    }
    files_df = table(
        FILES_SCHEMA,
        *((name, r.rds(frame)) for name, frame in frames.items()),
        ("d", b"X"),
    )
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    decoded = ingest_rds_all_columns(
        files_df.mapInArrow(count_reads, FILES_SCHEMA), DECLARED_SCHEMA
    )
    records_df, source_names = expand_extra_columns(decoded)
    assert source_names == {
        "causes": "causes",
        "further_id": "id",
        "note": "note",
        "further_note": "note",
    }
    expected = [
        (1, '["A00","B01"]', 10, "first", 1.5),
        (2, None, 20, None, 2.5),
        (3, *[None] * 4),
    ]
    expected += [(n, None, None, str(n), None) for n in range(100, 100 + num_rows)]
    assert_rows(records_df.drop("file_name", "row_position"), expected)
    assert_rows(get_unreadable_columns(decoded.statuses), [("a", "ragged")])
    assert read_count.value == 4


def test_reports_unsupported_column_and_keeps_other_columns(table):
    items = (
        r.identity_function,
        r.primitive_function,
        r.s4_object(x=r.doubles(1)),
        r.environment(),
    )
    frame = r.frame(
        4, hooks=r.listed(*items), id=r.sequence(1, 4), note=r.factor(*"abcd")
    )
    decoded = ingest_rds_all_columns(
        table(FILES_SCHEMA, ("a", r.rds(frame))), DECLARED_SCHEMA
    )
    assert_rows(
        expand_extra_columns(decoded)[0].select("id", "note"), enumerate("abcd", 1)
    )
    assert_rows(get_unreadable_columns(decoded.statuses), [("a", "hooks")])


def test_mixed_integer_types_are_widened_to_long(table):
    columns = {"a": r.integers(7), "b": r.long_integers(2**62 + 1)}
    files_df = table(
        FILES_SCHEMA,
        *((name, r.rds(r.frame(1, office=x))) for name, x in columns.items()),
    )
    records_df, _ = expand_extra_columns(
        ingest_rds_all_columns(files_df, DECLARED_SCHEMA)
    )
    assert sorted(row.office for row in records_df.collect()) == [7, 2**62 + 1]
