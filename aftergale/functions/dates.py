"""Date and time helpers. Times are UTC ``timestamp_ntz`` values in any session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    dayofmonth,
    floor,
    lit,
    make_date,
    monthname,
    pmod,
    regexp_extract,
    timestamp_add,
    translate,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, StructField, TimestampType

from aftergale.functions.columns import ColumnOrName, as_column, exact_column

_DAY = r"\d{4}-\d{2}-\d{2}"
_CLOCK = r"\d{2}:\d{2}:\d{2}"
# Capture groups: date, time of day, and the sign, hours and minutes of the UTC offset.
_TIME = (
    r"\A(\d{4}[-/]\d\d?[-/]\d\d?)"
    r"(?:[ T](\d\d?:\d\d(?::\d\d(?:\.\d+)?)?)"
    r"(?: ?(?:Z|UTC|([+-])([01]\d)(?::?([0-5]\d))?))?)?\z"
)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in exact ``yyyy-MM-dd`` format; return null otherwise."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DAY}\z"), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a date with optional time and offset into a UTC timestamp; return null if invalid.

    Accepts formats such as ``2010-07-01``, ``2010/7/1 06:15`` and ``2010-07-01T06:15:30.5+08:00``.
    Omitted time fields default to 0 and the time zone to UTC. Microseconds are preserved.
    """
    date, time, sign, hours, minutes = (
        regexp_extract(text, _TIME, idx) for idx in range(1, 6)
    )
    local_ts = concat_ws(" ", translate(date, "/", "-"), time).try_cast("timestamp_ntz")
    hours, minutes = (
        concat(sign, lit("0"), part).cast("int") for part in (hours, minutes)
    )
    return timestamp_add("MINUTE", -(60 * hours + minutes), local_ts)


def parse_strict_timestamp(text: ColumnOrName) -> Column:
    """Read ``2010-07-01 06:00:00`` or ``2010-07-01T06:00:00Z``; anything else is null."""
    text = as_column(text)
    well_formed = text.rlike(rf"\A{_DAY}(?: {_CLOCK}|T{_CLOCK}Z)\z")
    return when(well_formed, text.try_cast("timestamp_ntz"))


def year_start(year: int) -> Column:
    """Return the start of a year as a timestamp literal that allows predicate pushdown."""
    return lit(f"{year:04d}-01-01").cast("timestamp_ntz")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC timestamp."""
    return timestamp_add("MICROSECOND", micros, year_start(1970))


def utc_time(field: StructField) -> Column:
    """Convert a string, date or timestamp (LTZ or NTZ) column to ``timestamp_ntz`` in UTC."""
    column = exact_column(field.name)
    if isinstance(field.dataType, StringType):
        return parse_timestamp(column)
    if isinstance(field.dataType, TimestampType):
        return from_epoch_micros(unix_micros(column))
    return column.cast("timestamp_ntz")


def date_parts(time: ColumnOrName) -> dict[str, Column]:
    """Return year, month and day-of-month expressions for ``withColumns``."""
    return {"year": F.year(time), "month": F.month(time), "day": dayofmonth(time)}


def in_years(year: ColumnOrName, years: range) -> Column:
    """Check whether a year falls within the given range."""
    return as_column(year).between(years[0], years[-1])


def is_month(month: ColumnOrName = "month") -> Column:
    """Check whether a month number is between 1 and 12."""
    return as_column(month).between(1, 12)


def month_index(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """Return a sequential month index for computing month differences across year boundaries."""
    return as_column(year).cast("bigint") * 12 + as_column(month) - 1


def month_indexes(years: range) -> range:
    """Return the ``month_index`` values for a range of years."""
    return range(years[0] * 12, (years[-1] + 1) * 12)


def month_parts(index: ColumnOrName) -> dict[str, Column]:
    """Convert a ``month_index`` to year and month expressions for ``withColumns``."""
    index = as_column(index)
    return {
        "year": floor(index / 12).cast("int"),
        "month": (pmod(index, 12) + 1).cast("int"),
    }


def month_start(index: ColumnOrName) -> Column:
    """Return the first day of the month for a ``month_index``."""
    parts = month_parts(index)
    return make_date(parts["year"], parts["month"], lit(1))


def month_label(month: ColumnOrName) -> Column:
    """Return ``Jan`` to ``Dec`` for months 1 to 12, or null for any other number."""
    return when(is_month(month), monthname(make_date(lit(2000), month, lit(1))))
