"""Serialise the columns of an R data frame that are not in the schema as one string per row.

Scalar values are formatted so that they round-trip through Spark's casts. Any other column with
one entry per row, such as a list, a matrix or a nested data frame, is serialised as JSON.
"""

import json
from collections import Counter
from collections.abc import Collection, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aftergale.sources.rds_format import (
    SIGNS_OF_DAMAGE,
    Frame,
    Vector,
    cells_of,
    column_type,
)

# A row's extra values keyed by column name. Names can repeat, so each maps to one value per column.
EXTRA_VALUES_TYPE = pa.map_(pa.string(), pa.list_(pa.string()))

# Bounds of the years 1 to 9999, in Unix epoch seconds.
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800
# These R classes are columnar: they store one vector per field rather than one entry per row.
_RECORD_CLASSES = {"data.frame", "POSIXlt"}


class ExtraColumn(NamedTuple):
    """A column not in the schema.

    ``occurrence`` is its zero-based index among same-named extra columns. ``type`` is None if unreadable.
    """

    name: str
    occurrence: int
    type: str | None
    cells: pa.Array


def further_columns(frame: Frame, schema_columns: Collection[str]) -> list[ExtraColumn]:
    """Return all columns except the first occurrence of each name in ``schema_columns``, sorted by name."""
    occurrences = Counter(dict.fromkeys(schema_columns, -1))
    columns = []
    for name, vector in zip(frame.column_names, frame.columns):
        name = name or ""
        if occurrences[name] >= 0:
            columns.append(
                ExtraColumn(name, occurrences[name], *_read(vector, frame.row_count))
            )
        occurrences[name] += 1
    return sorted(columns, key=lambda column: column.name)


def build_extra_value_maps(
    columns: Sequence[ExtraColumn], row_slice: slice
) -> pa.Array:
    """Build one ``EXTRA_VALUES_TYPE`` map per row in ``row_slice``, or an empty array if there are no columns."""
    if not columns:
        return pa.array([], EXTRA_VALUES_TYPE)
    flat_values = pa.concat_arrays([column.cells[row_slice] for column in columns])
    indices_by_row = np.arange(len(flat_values)).reshape(len(columns), -1).T
    first_indices = np.flatnonzero([column.occurrence == 0 for column in columns])
    offsets = (
        np.arange(len(indices_by_row))[:, None] * len(columns) + first_indices
    ).ravel()
    values = pa.ListArray.from_arrays(
        np.append(offsets, len(flat_values)), flat_values.take(indices_by_row.ravel())
    )
    keys = pa.array([column.name for column in columns]).take(
        np.tile(first_indices, len(indices_by_row))
    )
    return pa.MapArray.from_arrays(
        np.arange(len(indices_by_row) + 1) * len(first_indices), keys, values
    )


def _read(column: Any, row_count: int) -> tuple[str | None, pa.Array]:
    try:
        if type_name := column_type(column, row_count):
            return type_name, _format_as_strings(_to_arrow_array(column))
        row_values = _to_row_values(column, row_count)
        json_strings = (
            None if value in (None, [None]) else _to_json(value) for value in row_values
        )
        return "string", pa.array(json_strings, pa.string())
    except SIGNS_OF_DAMAGE:
        return None, pa.nulls(row_count, pa.string())


def _to_arrow_array(vector: Vector) -> pa.Array:
    """Convert an R vector of scalar values to an Arrow array."""
    size = len(vector.values)
    type_name, (strings, numbers) = column_type(vector, size), cells_of(
        "", vector, size
    )
    if not len(numbers):
        return pa.array(strings, pa.string())
    if type_name in ("date", "timestamp_ntz"):
        in_range = (numbers >= _FIRST_SECOND) & (numbers < _END_SECOND)
        micros = np.rint(np.where(in_range, numbers, 0) * 1e6).astype(np.int64)
        timestamps = pa.array(micros, pa.timestamp("us"), mask=~in_range)
        return timestamps.cast(pa.date32()) if type_name == "date" else timestamps
    return pa.array(numbers, from_pandas=True).cast(
        {"int": "int64"}.get(type_name, type_name)
    )


def _format_as_strings(values: pa.Array) -> pa.Array:
    strings = values.cast(pa.string())
    if pa.types.is_timestamp(values.type):
        return pc.replace_substring_regex(strings, r"\.?0+$", "")
    return strings


def _to_row_values(column: Vector, row_count: int) -> list:
    """Convert a column to one Python value per row, built from lists, dicts and scalars."""
    if _RECORD_CLASSES.intersection(column.texts("class")):
        fields = [_to_row_values(field, row_count) for field in column.values]
        return [
            _apply_names(column, [field[row] for field in fields])
            for row in range(row_count)
        ]
    if "dim" in column.attributes and column.attributes["dim"].values[0] == row_count:
        values = _to_python_values(column)
        return [values[row::row_count] for row in range(row_count)]
    if len(column.values) != row_count:
        raise ValueError("the column does not hold one entry per row")
    return _to_python_values(column)


def _to_python_values(vector: Vector) -> list:
    if vector.plain_type:
        return _to_arrow_array(vector).to_pylist()
    if isinstance(vector.values, list):
        return [
            None if item is None else _apply_names(item, _to_python_values(item))
            for item in vector.values
        ]
    return [None if np.isnan(number) else number for number in vector.values.tolist()]


def _apply_names(vector: Vector, values: list) -> dict | list:
    names = vector.texts("names")
    return (
        dict(zip(names, values)) if names and len(set(names)) == len(values) else values
    )


def _to_json(value: Any) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), default=str)
