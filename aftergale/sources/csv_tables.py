"""Read and write tables stored as CSV files with a shared header and ``NA`` as the null marker."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    left,
    length,
    lit,
    rtrim,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from aftergale.errors import InputError
from aftergale.functions.columns import exact_column
from aftergale.functions.dates import parse_timestamp
from aftergale.functions.missing import nan_to_null
from aftergale.sources.blocks import is_large_file
from aftergale.sources.cells import cast_text
from aftergale.sources.csv_files import NULL_MARKER, infer_type, null_if_missing
from aftergale.sources.csv_splits import split_records
from aftergale.sources.files import Paths
from aftergale.storage.publishing import publishing

# Multiline quoted fields make a file expensive to split, so keep each file small enough for one task.
ROWS_PER_FILE = 1_000_000

_QUOTE_OPTIONS = {"escape": '"'}
_DIALECT = {"header": True, **_QUOTE_OPTIONS}
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "enforceSchema": False}
# Higher compression levels are much slower and save little extra space.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}
_INFINITY_PATTERN = r"\A[+-]?Inf(?:inity)?\z"
_INFERRED_TYPES = {"double": DoubleType(), "timestamp": TimestampNTZType()}


def overwrite_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory at ``path`` with standard CSV files, each with a header.

    Null and NaN are written as ``NA``. The literal string ``NA`` is escaped with an extra trailing
    space, which ``read_stored_csv`` removes. The files are written to a staging directory and then
    published, so a failed write leaves the previous output readable.
    """
    with publishing(df.sparkSession, path) as staging_path:
        create_csv(df, staging_path)


def create_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write files in the ``overwrite_csv`` format, optionally gzipped, to a directory with no readers yet."""
    serialised_df = df.select(
        *(_serialise_field(field).alias(field.name) for field in df.schema)
    )
    writer = serialised_df.write.options(
        **_DIALECT,
        **(_GZIP_OPTIONS if gzip else {}),
        nullValue=NULL_MARKER,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    writer.csv(path, lineSep="\n")


def read_stored_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``overwrite_csv`` losslessly, failing on malformed records."""
    reader = spark.read.options(
        **_READ_OPTIONS, nullValue=NULL_MARKER, mode="FAILFAST", lineSep="\n"
    )
    return reader.csv(path, schema).select(
        *(_deserialise_field(field).alias(field.name) for field in schema)
    )


def scan_csv(
    spark: SparkSession,
    paths: Paths,
    schema: StructType | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files from any tool, trimming fields and treating empty or ``NA`` values as null.

    Columns are matched to ``schema`` by name, and values that can't be cast become null. Without
    a schema, types are inferred from all values; codes with leading zeros remain strings.

    Files larger than ``spark.sql.files.maxPartitionBytes`` are split across tasks. If no field
    contains a newline, set ``line_breaks=False`` to skip scanning them for record boundaries.
    """
    raw_df = _read_raw_fields(
        spark, paths if isinstance(paths, str) else list(paths), line_breaks
    )
    cleaned_columns = {
        name.strip("\ufeff \t"): null_if_missing(btrim(exact_column(name), lit(" \t")))
        for name in raw_df.columns
    }
    if schema is None:
        type_names = raw_df.agg(
            *(
                infer_type(column, parse_timestamp)
                for column in cleaned_columns.values()
            )
        ).first()
        data_types = [
            _INFERRED_TYPES.get(type_name, StringType()) for type_name in type_names
        ]
        schema = StructType(list(map(StructField, cleaned_columns, data_types)))
    if missing_columns := [
        name for name in schema.names if name not in cleaned_columns
    ]:
        raise InputError(
            f"the CSV files at {paths} lack the columns {', '.join(missing_columns)}"
        )
    return raw_df.select(
        *(
            _cast_field(cleaned_columns[field.name], field).alias(field.name)
            for field in schema
        )
    )


def _read_raw_fields(spark: SparkSession, paths: Paths, line_breaks: bool) -> DataFrame:
    raw_df = (
        spark.read.options(**_READ_OPTIONS).option("multiLine", line_breaks).csv(paths)
    )
    large_files_df = spark.read.text(paths, lineSep="\n").filter(is_large_file(spark))
    if not line_breaks or large_files_df.isEmpty():
        return raw_df
    return raw_df.filter(~is_large_file(spark)).union(
        split_records(large_files_df, raw_df.columns, _QUOTE_OPTIONS)
    )


def _cast_field(text: Column, field: StructField) -> Column:
    value = cast_text(text, field.dataType)
    if isinstance(field.dataType, DoubleType | FloatType):
        return coalesce(
            value, when(text.rlike(_INFINITY_PATTERN), text.try_cast(field.dataType))
        )
    return value


def _serialise_field(field: StructField) -> Column:
    column = exact_column(field.name)
    if isinstance(field.dataType, StringType):
        return when(rtrim(column) == NULL_MARKER, concat(column, lit(" "))).otherwise(
            column
        )
    if isinstance(field.dataType, DoubleType | FloatType):
        return nan_to_null(column)
    if isinstance(field.dataType, TimestampNTZType):
        return column.cast("string")
    return column


def _deserialise_field(field: StructField) -> Column:
    column = exact_column(field.name)
    if isinstance(field.dataType, StringType):
        unpadded = left(column, length(column) - 1)
        return when(rtrim(column) == NULL_MARKER, unpadded).otherwise(column)
    return column
