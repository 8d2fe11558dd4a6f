"""Column expressions that extract basic geometry properties from GeoJSON strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    get_json_object,
    lit,
    regexp_count,
    regexp_extract_all,
)

from aftergale.functions.columns import ColumnOrName

_POSITION = r"\[\s*([-\d][^,\]\s]*)\s*,\s*([^,\]\s]+)"


def _coordinates(geometry: ColumnOrName) -> Column:
    return get_json_object(geometry, "$.coordinates")


def geometry_type(geometry: ColumnOrName) -> Column:
    """Return the GeoJSON type, such as ``Polygon`` or ``MultiPolygon``."""
    return get_json_object(geometry, "$.type")


def count_points(geometry: ColumnOrName) -> Column:
    """Count the points in all rings, including holes and closing points."""
    return regexp_count(_coordinates(geometry), lit(_POSITION)).cast("bigint")


def bounding_box_centre(geometry: ColumnOrName) -> dict[str, Column]:
    """Return the bounding box centre as ``longitude`` and ``latitude`` for ``withColumns``."""

    def midpoint(axis: int) -> Column:
        coord_strings = regexp_extract_all(_coordinates(geometry), lit(_POSITION), axis)
        degrees = coord_strings.try_cast("array<double>")
        return (array_min(degrees) + array_max(degrees)) / 2

    return {"longitude": midpoint(1), "latitude": midpoint(2)}
