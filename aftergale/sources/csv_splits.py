"""Parallel reads of a large CSV file whose quoted fields may contain line breaks.

Counting quotes would fail on a literal quote in an unquoted field, such as 5" nail. Instead, each
block is scanned from both initial states, outside and inside quotes, and the resulting state
transitions are composed in file order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    first,
    from_csv,
    last,
    lit,
    lower,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract_all,
    regexp_substr,
    replace,
    when,
)

from aftergale.functions.columns import exact_column
from aftergale.sources.blocks import (
    BLOCK_KEYS,
    preceding_blocks_window,
    file_order_window,
    read_blocks,
    align_to_record_boundaries,
    sum_preceding_blocks,
)
from aftergale.storage.scratch import stage

# A field is quoted only if its first character is a quote. None of these patterns backtrack.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"[^,\n]*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"|(?!")){_UNQUOTED_PATTERN}'
_COMPLETE_RECORDS_PATTERN = rf"\A(?:{_FIELD_PATTERN}[,\n])*+\z"
_RECORD_END_PATTERN = (
    rf'\A{_QUOTED_PATTERN}"{_UNQUOTED_PATTERN}(?:,{_FIELD_PATTERN})*+\n'
)
# An unterminated quoted field consumes the rest of the file.
_LENIENT_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"?+)?+{_UNQUOTED_PATTERN}'
_RECORD_PATTERN = rf"(?=[^\n]){_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+"


def split_records(
    lines: DataFrame, columns: Sequence[str], csv_options: Mapping[str, str]
) -> DataFrame:
    """Parse ``lines``, which Spark split on every line feed, into records of string ``columns``.

    The result matches a single-task read, provided that every closing quote ends its field.
    A header that does not match the expected columns raises an error.
    """
    partition_cols = lines.drop("value").columns
    data_cols = [name for name in columns if name not in partition_cols]
    schema = ", ".join(f"field_{index} string" for index in range(len(data_cols)))
    fields = [col(f"fields.field_{index}") for index in range(len(data_cols))]

    normalised_content = when(
        col("crlf"), replace(_decode_content(), lit("\r\n"), lit("\n"))
    )
    records = posexplode(
        regexp_extract_all(
            normalised_content.otherwise(_decode_content()), lit(_RECORD_PATTERN), 0
        )
    )
    parsed = (
        _build_record_blocks(lines)
        .select(*partition_cols, "is_first", records)
        .withColumn("fields", explode(array(from_csv("col", schema, csv_options))))
    )
    header = lower(concat_ws(",", *fields))
    header_error = raise_error(concat(lit("a CSV file has another header: "), header))
    is_data_row = (
        when(~col("is_first") | (col("pos") > 0), True)
        .when(header == lower(lit(",".join(data_cols))), False)
        .otherwise(header_error)
    )
    aliased_fields = (
        field.alias(name) for field, name in zip(fields, data_cols, strict=True)
    )
    return parsed.filter(is_data_row).select(
        *aliased_fields, *map(exact_column, partition_cols)
    )


def _build_record_blocks(lines: DataFrame) -> DataFrame:
    """Build blocks of complete records, with a ``crlf`` flag for files with CRLF line endings."""
    block_flags = {
        "opens": ~_decode_content().rlike(_COMPLETE_RECORDS_PATTERN),
        "stays_open": ~concat(lit('"'), _decode_content()).rlike(
            _COMPLETE_RECORDS_PATTERN
        ),
        "starts_crlf": _decode_content().rlike(r"\A[^\r\n]*+\r\n"),
    }
    blocks = stage(read_blocks(lines, "\n").withColumns(block_flags))

    # Each block either resets the quote state to a fixed value, toggles it or leaves it unchanged.
    opens = col("opens").cast("int")
    stays_open = col("stays_open").cast("int")
    with_toggle_counts = blocks.withColumn(
        "flips", sum_preceding_blocks((opens > stays_open).cast("int"))
    )
    reset_state = when(opens == stays_open, opens + col("flips"))
    last_reset_state = coalesce(
        last(reset_state, ignorenulls=True).over(preceding_blocks_window()), lit(0)
    )
    states = with_toggle_counts.select(
        *BLOCK_KEYS,
        ((last_reset_state + col("flips")) % 2 == 1).alias("inside"),
        first("starts_crlf").over(file_order_window()).alias("crlf"),
    )
    partial_record_length = octet_length(
        regexp_substr(_decode_content(), lit(_RECORD_END_PATTERN))
    )
    return align_to_record_boundaries(
        blocks, states, when(col("inside"), partial_record_length).otherwise(0)
    )


def _decode_content() -> Column:
    return col("content").cast("string")
