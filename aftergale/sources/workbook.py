"""Decode the first sheet of each XLSX workbook, processing files in parallel on the executors."""

import io
import posixpath
import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, dropwhile
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from aftergale.errors import InputError
from aftergale.sources.cells import CHUNK_SCHEMA, CHUNK_ROWS, unpack_chunks

Row = dict[int, str | float]

_BATCH_SCHEMA = pa.schema([pa.field("file_name", pa.string()), *CHUNK_SCHEMA])
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")


def ingest_workbook(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Read each workbook's first sheet as string or numeric columns, matched to ``schema`` by position.

    The header row is always skipped. Strings are trimmed, and empty ones become null. The job
    fails if a workbook is unreadable or its column count differs from ``schema``.
    """
    chunks_df = files_df.select("file_name", "content").mapInArrow(
        partial(_decode_batches, width=len(schema)), from_arrow_schema(_BATCH_SCHEMA)
    )
    return unpack_chunks(chunks_df, schema)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(
            batch["file_name"].to_pylist(), batch["content"], strict=True
        ):
            try:
                for rows in batched(
                    enumerate(_iter_data_rows(content.as_py(), width), 1), CHUNK_ROWS
                ):
                    yield _build_chunk(file_name, dict(rows), width)
            except (
                BadZipFile,
                ElementTree.ParseError,
                LookupError,
                ValueError,
            ) as error:
                raise InputError(
                    f"workbook {file_name} can't be read: {error}"
                ) from error


def _build_chunk(file_name: str, rows: dict[int, Row], width: int) -> pa.RecordBatch:
    def get_column_values(value_type: type) -> list[list]:
        return [
            [
                (
                    row[column_number]
                    if isinstance(row.get(column_number), value_type)
                    else None
                )
                for row in rows.values()
            ]
            for column_number in range(1, width + 1)
        ]

    field_values = [
        file_name,
        list(rows),
        get_column_values(str),
        get_column_values(float),
    ]
    return pa.record_batch([[value] for value in field_values], schema=_BATCH_SCHEMA)


def _iter_data_rows(content: bytes, width: int) -> Iterator[Row]:
    rows = dropwhile(
        lambda row: not row, _iter_sheet_rows(ZipFile(io.BytesIO(content)))
    )
    column_count = max(next(rows, [0]))
    for row in rows:
        column_count = max([column_count, *row])
        yield row
    if column_count != width:
        raise ValueError(
            f"its first sheet has {column_count} columns instead of {width}"
        )


def _iter_sheet_rows(archive: ZipFile) -> Iterator[Row]:
    """Yield each row's non-empty cells by column number. Rows omitted from the file yield empty dicts."""
    sheet_path, strings_path = _locate_parts(archive)
    shared_strings = (
        list(map(_extract_text, _iter_elements(archive, strings_path, "si")))
        if strings_path
        else []
    )
    previous_row_number = 0
    for element in _iter_elements(archive, sheet_path, "row"):
        row_number = int(element.get("r", previous_row_number + 1))
        yield from ({} for _ in range(previous_row_number + 1, row_number))
        row, column_number, previous_row_number = {}, 0, row_number
        for cell in element.findall("{*}c"):
            column_number = (
                _parse_column_number(cell.get("r"))
                if cell.get("r")
                else column_number + 1
            )
            if (value := _parse_cell_value(cell, shared_strings)) != "":
                row[column_number] = value
        yield row


def _locate_parts(archive: ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet and the shared strings table, if there is one."""
    paths_by_id, paths_by_type = {}, {}
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        part_path = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        ).lstrip("/")
        paths_by_id[rel.attrib["Id"]] = paths_by_type[
            posixpath.basename(rel.attrib["Type"])
        ] = part_path
    sheet_rel_ids = [
        value
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
        for name, value in sheet.items()
        if name.endswith("}id")
    ]
    return paths_by_id[sheet_rel_ids[0]], paths_by_type.get("sharedStrings")


def _iter_elements(
    archive: ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements matching ``tag`` to avoid holding a sheet's full XML tree in memory."""
    for _, element in ElementTree.iterparse(archive.open(part_path)):
        if element.tag.rpartition("}")[2] == tag:
            yield element
            element.clear()


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | float:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v", "")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.findall("{*}is")))
    if cell_type == "e" or not raw_value:
        return ""
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    return float(raw_value) if cell_type == "n" else raw_value.strip(" \t")


def _extract_text(string: ElementTree.Element) -> str:
    runs = [*string.findall("{*}t"), *string.findall("{*}r/{*}t")]
    text = "".join(run.text or "" for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text).strip(
        " \t"
    )


def _parse_column_number(cell_reference: str) -> int:
    letters = cell_reference.rstrip("0123456789")
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)
