"""Decode serialised R data frames (RDS files) in parallel on the executors."""

from collections.abc import Collection, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, get, inline, isnotnull, isnull
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from aftergale.sources.cells import CHUNK_SCHEMA, CHUNK_ROWS, unpack_chunks
from aftergale.sources.files import DecodedFiles, Materialiser
from aftergale.sources.rds_columns import (
    EXTRA_VALUES_TYPE,
    build_extra_value_maps,
    further_columns,
)
from aftergale.sources.rds_format import RdsError, read_frame
from aftergale.storage.scratch import stage

# Map column that holds a record's values for columns not in the schema.
EXTRA_VALUES_COLUMN = "further"

_EXTRA_COLUMN_TYPE = pa.struct(
    {"name": pa.string(), "occurrence": pa.int32(), "type": pa.string()}
)
_STATUS_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "row_count": pa.int64(),
        "column_names": pa.list_(pa.string()),
        "further_columns": pa.list_(_EXTRA_COLUMN_TYPE),
    }
)


def ingest_rds(
    files_df: DataFrame, schema: StructType, materialise: Materialiser = stage
) -> DecodedFiles:
    """Decode each ``content`` once, passing the other columns through to both records and statuses.

    Columns are matched to ``schema`` by name; missing ones are null and extra ones are ignored. A
    file that is not a complete data frame yields no records, only a status with ``problem`` set.
    """
    return _split_records_and_statuses(
        unpack_chunks(_decode(files_df, schema.names), schema), files_df, materialise
    )


def get_rds_statuses(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Return only the ``ingest_rds`` statuses: each file's row count and columns, or its error."""
    return _decode(files_df, schema.names, parts_per_file=1).drop(*CHUNK_SCHEMA.names)


def ingest_rds_all_columns(
    files_df: DataFrame, schema: StructType, materialise: Materialiser = stage
) -> DecodedFiles:
    """Like ``ingest_rds``, but also retain columns not in ``schema``, still in a single pass.

    Each record's ``further`` map holds the string values of the extra columns, grouped by name. Each
    status lists these columns and their types in ``further_columns``, for ``expand_extra_columns``.
    """
    chunks_df = _decode(files_df, schema.names, whole=True)
    return _split_records_and_statuses(
        unpack_chunks(chunks_df, schema, [EXTRA_VALUES_COLUMN]), files_df, materialise
    )


def expand_extra_columns(
    decoded: DecodedFiles, reserved: Collection[str] = ()
) -> tuple[DataFrame, dict[str, str]]:
    """Expand the extra values from ``ingest_rds_all_columns`` into typed columns, merged across files.

    When types conflict, integers widen to the other numeric type and anything else becomes a string.
    Returns the records and a mapping from each new column's name to its source name. A column is
    renamed if Spark would confuse it with another column or a ``reserved`` name.
    """
    extra_columns_df = decoded.statuses.select(inline("further_columns")).dropna()
    columns = sorted(
        extra_columns_df.groupBy("name", "occurrence")
        .agg(collect_set("type"))
        .collect()
    )
    base_columns = decoded.records.drop(EXTRA_VALUES_COLUMN).columns
    name_mapping = _resolve_name_collisions(
        (column.name for column in columns), [*base_columns, *reserved]
    )
    expanded_columns = [
        get(col(EXTRA_VALUES_COLUMN)[name], occurrence)
        .try_cast(_resolve_common_type(type_names))
        .alias(alias)
        for alias, (name, occurrence, type_names) in zip(
            name_mapping, columns, strict=True
        )
    ]
    return decoded.records.select(*base_columns, *expanded_columns), name_mapping


def get_unreadable_columns(statuses_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``column_name`` of extra columns that can't be read as one value per row."""
    extra_columns_df = statuses_df.select("file_name", inline("further_columns"))
    return extra_columns_df.where(isnull("type")).select(
        "file_name", col("name").alias("column_name")
    )


def _resolve_common_type(type_names: Collection[str]) -> str:
    if len(type_names) == 1:
        return next(iter(type_names))
    non_int_types = set(type_names) - {"int"}
    return (
        non_int_types.pop() if non_int_types in ({"bigint"}, {"double"}) else "string"
    )


def _resolve_name_collisions(
    names: Iterable[str], reserved: Collection[str]
) -> dict[str, str]:
    """Map unique aliases to source names. Spark ignores case, and a leading ``_`` marks internal columns."""
    used_names = {"", *map(str.lower, reserved)}
    name_mapping = {}
    for name in names:
        alias = name
        while alias.lower() in used_names or alias.startswith("_"):
            alias = f"further_{alias}"
        used_names.add(alias.lower())
        name_mapping[alias] = name
    return name_mapping


def _split_records_and_statuses(
    decoded_df: DataFrame, files_df: DataFrame, materialise: Materialiser
) -> DecodedFiles:
    records_df, statuses_df = DecodedFiles.split(
        decoded_df, isnotnull("row_position"), materialise
    )
    metadata_columns = files_df.drop("content").columns
    return DecodedFiles(
        records_df.drop(*_STATUS_SCHEMA.names),
        statuses_df.select(*metadata_columns, *_STATUS_SCHEMA.names),
    )


def _decode(
    files_df: DataFrame,
    schema_columns: list[str],
    whole: bool = False,
    parts_per_file: int | None = None,
) -> DataFrame:
    base_schema = pa.schema(
        [
            *to_arrow_schema(files_df.drop("content").schema),
            *_STATUS_SCHEMA,
            *CHUNK_SCHEMA,
        ]
    )
    extra_field = pa.field(EXTRA_VALUES_COLUMN, pa.list_(EXTRA_VALUES_TYPE))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata_rows = batch.drop_columns("content").to_pylist()
            for metadata, content in zip(metadata_rows, batch["content"], strict=True):
                chunks = _iter_file_chunks(content.as_py(), schema_columns, whole)
                for chunk, extra_values in islice(chunks, parts_per_file):
                    output_batch = pa.RecordBatch.from_pylist(
                        [metadata | chunk], base_schema
                    )
                    extra_array = pa.ListArray.from_arrays(
                        [0, len(extra_values)], extra_values
                    )
                    yield (
                        output_batch.append_column(extra_field, extra_array)
                        if whole
                        else output_batch
                    )

    return files_df.mapInArrow(
        decode_batches,
        from_arrow_schema(base_schema.append(extra_field) if whole else base_schema),
    )


def _iter_file_chunks(
    content: bytes, schema_columns: list[str], whole: bool
) -> Iterator[tuple[dict, pa.Array]]:
    """Yield a file's status, then its rows in chunks, each paired with its extra column values."""
    empty_values = pa.array([], EXTRA_VALUES_TYPE)
    try:
        frame = read_frame(content, schema_columns)
    except RdsError as error:
        yield {"problem": str(error)}, empty_values
        return
    extra_columns = further_columns(frame, schema_columns) if whole else []
    status = {"row_count": frame.row_count, "column_names": frame.column_names}
    yield status | {
        "further_columns": [column[:3] for column in extra_columns]
    }, empty_values
    for start in range(0, frame.row_count, CHUNK_ROWS):
        row_slice = slice(start, min(start + CHUNK_ROWS, frame.row_count))
        chunk = {
            "row_position": np.arange(row_slice.start, row_slice.stop) + 1,
            "texts": [column[row_slice] for column in frame.texts],
            "numbers": [column[row_slice] for column in frame.numbers],
        }
        yield chunk, build_extra_value_maps(extra_columns, row_slice)
