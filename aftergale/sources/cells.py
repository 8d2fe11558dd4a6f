"""Cast raw cell values to their declared types.

Binary format decoders do as little as possible in Python: they emit chunks of rows in which
every cell is either a string or a number, and Spark explodes and casts them.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, inline_outer, rint, when
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from aftergale.functions.dates import from_epoch_micros, parse_date, parse_timestamp
from aftergale.functions.missing import nan_to_null
from aftergale.functions.text import parse_number

CHUNK_ROWS = 20_000

# ``texts`` and ``numbers`` hold one list per declared column, which may be empty if the column has
# no cells of that type. Dates and timestamps are encoded as seconds since the Unix epoch.
CHUNK_SCHEMA = pa.schema(
    {
        "row_position": pa.list_(pa.int64()),
        "texts": pa.list_(pa.list_(pa.string())),
        "numbers": pa.list_(pa.list_(pa.float64())),
    }
)

TimestampParser = Callable[[Column], Column]

_SECONDS_TO_YEAR_10000 = 253_402_300_800


def cast_text(
    text: Column,
    data_type: DataType,
    timestamp_parser: TimestampParser = parse_timestamp,
) -> Column:
    """Cast a string column to ``data_type``, returning null for invalid values."""
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, TimestampNTZType):
        return timestamp_parser(text)
    if isinstance(data_type, IntegralType):
        return coalesce(
            text.try_cast(data_type), cast_number(parse_number(text), data_type)
        )
    if isinstance(data_type, NumericType):
        return parse_number(text).try_cast(data_type)
    return text.try_cast(data_type)


def cast_number(number: Column, data_type: DataType) -> Column:
    """Cast a double column to ``data_type``, returning null for NaN or invalid values."""
    number = nan_to_null(number)
    integral_value = when(number == rint(number), number)
    if isinstance(data_type, DateType | TimestampNTZType):
        seconds = when(F.abs(number) < _SECONDS_TO_YEAR_10000, number)
        return from_epoch_micros(rint(seconds * 1e6).cast("bigint")).cast(data_type)
    if isinstance(data_type, StringType):
        return coalesce(
            integral_value.try_cast("bigint").cast(data_type), number.cast(data_type)
        )
    return (integral_value if isinstance(data_type, IntegralType) else number).try_cast(
        data_type
    )


def unpack_chunks(
    chunks: DataFrame, schema: StructType, extra_array_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each chunk into typed rows, placing the non-chunk columns first.

    Input rows without a chunk are kept with a null ``row_position``. Each column in
    ``extra_array_cols`` is an array with one additional value per row of the chunk.
    """
    passthrough_cols = [
        name
        for name in chunks.columns
        if name not in (*CHUNK_SCHEMA.names, *extra_array_cols)
    ]
    cell_arrays = [
        col(chunk_col)[index].alias(f"{chunk_col}_{index}")
        for chunk_col in ("texts", "numbers")
        for index in range(len(schema))
    ]
    cells = chunks.select(
        *passthrough_cols,
        inline_outer(arrays_zip("row_position", *cell_arrays, *extra_array_cols)),
    )
    typed_cols = [
        coalesce(
            cast_text(col(f"texts_{index}"), field.dataType),
            cast_number(col(f"numbers_{index}"), field.dataType),
        ).alias(field.name.lower())
        for index, field in enumerate(schema)
    ]
    return cells.select(
        *passthrough_cols, "row_position", *typed_cols, *extra_array_cols
    )
