"""Wind speed unit conversion and classification."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from aftergale.functions.columns import ColumnOrName
from aftergale.functions.missing import nan_to_null
from aftergale.study import CATEGORIES, CATEGORY_LIMITS, KNOTS_PER_METRE_PER_SECOND


def convert_units(
    speed: ColumnOrName, factor: float = KNOTS_PER_METRE_PER_SECOND
) -> Column:
    """Convert a measurement, by default from metres per second to knots. NaN becomes null."""
    return nan_to_null(speed) * factor


def classify_bands(
    value: ColumnOrName,
    breaks: Sequence[float] = CATEGORY_LIMITS,
    labels: Sequence[str] = CATEGORIES,
) -> Column:
    """Bin values using ``breaks`` as inclusive lower bounds. Missing values get the first label."""
    if len(labels) != len(breaks) + 1 or any(
        low >= high for low, high in pairwise(breaks)
    ):
        raise ValueError(
            "bands need rising breaks and one label more than there are breaks"
        )
    cleaned = nan_to_null(value)
    band = lit(labels[0])
    for threshold, label in zip(breaks, labels[1:], strict=True):
        band = when(cleaned >= threshold, label).otherwise(band)
    return band
