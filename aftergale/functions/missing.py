"""Missing-value helpers. Both null and floating-point NaN are treated as missing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, isnull, when
from pyspark.sql.types import DoubleType, FloatType, StructField

from aftergale.functions.columns import ColumnOrName, as_column, exact_column


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN, which Spark orders above every number, with null. Preserve the data type."""
    number = as_column(number)
    return when(~isnan(number), number)


def is_missing(field: StructField) -> Column:
    """Check whether the column described by ``field`` is null or, if floating-point, NaN."""
    column = exact_column(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return isnull(column) | isnan(column)
    return isnull(column)


def is_finite(number: ColumnOrName) -> Column:
    """Check whether a number is neither infinite nor NaN."""
    return F.abs(number) < float("inf")


def is_finite_positive(number: ColumnOrName) -> Column:
    """Check whether a number is a valid population: positive and neither infinite nor NaN."""
    number = as_column(number)
    return (number > 0) & (number < float("inf"))
