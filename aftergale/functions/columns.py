"""Basic helpers for writing column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, lit, sequence, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def exact_column(name: str) -> Column:
    """Reference a column by its quoted name, as data-derived names may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def explode_range(first: Column | int, last: Column | int) -> Column:
    """Generate one row per integer from ``first`` to ``last``, inclusive."""
    return explode(sequence(lit(first), lit(last)))


def explode_literals(values: Iterable) -> Column:
    """Generate one row per value in a small collection of literals."""
    return explode(lit(list(values)))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def membership_flag(value: ColumnOrName, members: Iterable) -> Column:
    """Return 1 if the value is in ``members``, otherwise 0 (including for missing values)."""
    return flag(as_column(value).isin(list(members)))
