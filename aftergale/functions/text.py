"""String helpers for cleaning codes and names, and for parsing and formatting numbers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    format_number,
    lit,
    substr,
    try_element_at,
    when,
)

from aftergale.functions.columns import ColumnOrName, as_column
from aftergale.study import CODE_PREFIX

_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def strip_prefix(code: ColumnOrName, prefix: str = CODE_PREFIX) -> Column:
    """Remove one leading ``prefix``, matched exactly."""
    code = as_column(code)
    return when(code.startswith(prefix), substr(code, lit(len(prefix) + 1))).otherwise(
        code
    )


def recode_values(value: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace values in a single pass using a small mapping; leave unmapped values unchanged."""
    value = as_column(value)
    if not mapping:
        return value
    lookup_map = create_map(*(lit(text) for pair in mapping.items() for text in pair))
    return coalesce(try_element_at(lookup_map, value), value)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal with optional sign and exponent; return null otherwise, even for ``NaN``."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def format_thousands(number: ColumnOrName) -> Column:
    """Format an integer with thousands separators, as in ``12,345``."""
    return format_number(number, 0)
