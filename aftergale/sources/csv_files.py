"""Parse CSV files whose headers may differ from file to file.

Spark's CSV reader applies one header to all files, so these files are read whole, as rows with
``file_name`` and ``content``, and split into records and fields using column expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    ltrim,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    split,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from aftergale.functions.dates import parse_strict_timestamp
from aftergale.functions.text import parse_number
from aftergale.operators.tables import repartition_for_fanout
from aftergale.sources.cells import TimestampParser, cast_text

NULL_MARKER = "NA"

# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_FIELD_PATTERN = r'(?: *+"(?:[^"]++|"")*+")?+[^,\n]*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def null_if_missing(text: Column) -> Column:
    """Replace empty and ``NA`` fields with null."""
    return when(~text.isin("", NULL_MARKER), text)


def infer_type(
    text: Column, timestamp_parser: TimestampParser = parse_strict_timestamp
) -> Column:
    """Return an aggregate inferring a column's type: 'empty', 'double', 'timestamp' or 'string'."""
    is_number = (isnotnull(parse_number(text)) | (text == "NaN")) & ~text.rlike(
        r"\A0\d"
    )
    non_null_count = count(text)
    return (
        when(non_null_count == 0, "empty")
        .when(count_if(is_number) == non_null_count, "double")
        .when(count(timestamp_parser(text)) == non_null_count, "timestamp")
        .otherwise("string")
    )


def ingest_csv(
    files: DataFrame,
    schema: StructType,
    timestamp_parser: TimestampParser = parse_strict_timestamp,
) -> DataFrame:
    """Parse CSV records into typed rows, resolving ``schema`` against each file's own header.

    Malformed records are kept: ``problem`` reports a wrong field count or unparseable values.
    ``record_position`` is the record's offset from the header, counting blank lines.
    """
    field_indices = array(
        *(array_position("header", name) - 1 for name in schema.names)
    )
    file_layouts = _split_files(files).withColumns(
        {"width": size("header"), "places": field_indices.cast("array<int>")}
    )
    raw_cols, typed_cols = {}, {}
    parse_errors = [when(size("fields") != col("width"), "wrong field count")]
    for index, field in enumerate(schema):
        raw_name = f"_text_{index}"
        output_name = field.name.lower()
        raw_cols[raw_name] = _unquote(get("fields", col("places")[index]))
        value = null_if_missing(col(raw_name))
        typed_cols[output_name] = cast_text(value, field.dataType, timestamp_parser)
        parse_errors.append(
            when(isnull(output_name) & (value != "NaN"), f"unreadable {field.name}")
        )

    records = _parse_records(file_layouts.drop("header")).filter(isnotnull("record"))
    error_message = nullif(concat_ws("; ", *parse_errors), lit("")).alias("problem")
    typed_records = records.withColumns(raw_cols).withColumns(typed_cols)
    return typed_records.select(
        "file_name", "record_position", *typed_cols, error_message
    )


def get_csv_statuses(files: DataFrame, schema: StructType) -> DataFrame:
    """Return each ``file_name``, with a ``problem`` if its header has no column from ``schema``."""
    has_expected_column = arrays_overlap(
        _parse_header(regexp_extract(_decode_content(), _RECORD_PATTERN, 0)),
        lit(schema.names),
    )
    error_message = when(
        ~coalesce(has_expected_column, lit(False)),
        "the header names no expected column",
    )
    return files.select("file_name", error_message.alias("problem"))


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return the non-null count and inferred type for each column of each file."""
    cells = (
        _parse_records(_split_files(files))
        .select(
            "file_name", "fields", posexplode("header").alias("index", "column_name")
        )
        .withColumn("text", _unquote(get("fields", col("index"))))
    )
    value = null_if_missing(col("text"))
    position = (col("index") + 1).alias("column_position")
    return cells.groupBy("file_name", position, "column_name").agg(
        count(value).alias("filled_count"), infer_type(value).alias("guessed_type")
    )


def _split_files(files: DataFrame) -> DataFrame:
    """Split each file into ``lines``, header included, and parse the ``header`` column names."""
    lines = files.select("file_name", _decode_content().alias("text")).select(
        "file_name", _split(col("text"), "\n", _RECORD_PATTERN).alias("lines")
    )
    return lines.withColumn("header", _parse_header(get("lines", 0)))


def _decode_content() -> Column:
    return ltrim(col("content").cast("string"), lit("\ufeff \r\n"))


def _parse_header(first_line: Column) -> Column:
    return transform(_split(_trim_line(first_line), ",", _FIELD_PATTERN), _unquote)


def _parse_records(split_files: DataFrame) -> DataFrame:
    """Explode lines into rows with a ``record`` and raw ``fields``, null for header or blank lines.

    Lines are repartitioned first to avoid skew, so all tasks share the parsing of a large file.
    """
    lines = split_files.select(
        "*", posexplode_outer("lines").alias("record_position", "line")
    )
    return (
        repartition_for_fanout(lines.drop("lines"), "file_name", "record_position")
        .withColumn("record", when(col("record_position") > 0, _trim_line(col("line"))))
        .withColumn("fields", _split(col("record"), ",", _FIELD_PATTERN))
    )


def _trim_line(line: Column) -> Column:
    return nullif(rtrim(line, lit(" \r")), lit(""))


def _split(text: Column, delimiter: str, token_pattern: str) -> Column:
    """Split text on a delimiter, using the slower ``token_pattern`` only if it contains quotes."""
    quote_aware_tokens = regexp_extract_all(
        concat(lit(delimiter), text), lit(f"{delimiter}({token_pattern})")
    )
    return when(text.contains('"'), quote_aware_tokens).otherwise(
        split(text, delimiter)
    )


def _unquote(field: Column) -> Column:
    trimmed = trim(field)
    unquoted = replace(substring(trimmed, 2, length(trimmed) - 2), lit('""'), lit('"'))
    return when(trimmed.like('"%"'), trim(unquoted)).otherwise(trimmed)
