"""Find neighbouring boundaries with a grid-based spatial join, avoiding a cross join."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    hypot,
    isnotnull,
    lit,
    log2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from aftergale.functions.columns import explode_range, explode_literals
from aftergale.functions.outlines import OUTLINE_COLUMNS, gap_between, outline_of
from aftergale.operators.joins import lookup_join
from aftergale.operators.tables import (
    repartition_for_fanout,
    literal_table,
    union_with_label,
)
from aftergale.storage.scratch import stage

# Distances that differ by at most this many degrees are treated as equal.
TIE_DEGREES = 1e-9
# Cell size ratio between grid levels when searching for a shape near an island.
CELL_GROWTH = 4

# Schema for a shape's bounding box, representative point and outline.
_SHAPE = pa.schema(
    {
        "shape_id": pa.string(),
        **dict.fromkeys(("west", "south", "east", "north", "x", "y"), pa.float64()),
        "outline": pa.binary(),
    }
)
_AXES = (("west", "east"), ("south", "north"))
_LINKS = "shape_id string, neighbour_id string, gap_degrees double"


def boundary_neighbours(boundaries: DataFrame) -> DataFrame:
    """Pair each ``shape_id`` with every ``neighbour_id`` at its minimum ``gap_degrees``.

    A shape's neighbours are those it touches or overlaps; an island gets its nearest shapes at any
    distance. Coordinates are treated as planar, and invalid polygons are skipped. The first pass
    compares shapes with intersecting bounding boxes. Only islands need a second pass, limited to
    the distance to a nearby shape, so the cost depends on local density rather than map extent.
    """
    polygons = boundaries.select("shape_id", "geometry").dropna()
    shapes = stage(polygons.mapInArrow(_read_shapes, from_arrow_schema(_SHAPE)))
    if shapes.select("shape_id").distinct().limit(2).count() < 2:
        return literal_table(boundaries.sparkSession, [], _LINKS)
    boxes = shapes.drop("outline").withColumn("reach", lit(0.0))

    def find_nearest_in_radius(searching: DataFrame) -> DataFrame:
        gaps = stage(_measure(_find_candidates_in_radius(searching, boxes), shapes))
        min_gaps = gaps.groupBy("shape_id").agg(F.min("gap_degrees").alias("smallest"))
        is_nearest = col("gap_degrees") <= col("smallest") + TIE_DEGREES
        return gaps.join(min_gaps, "shape_id").where(is_nearest)

    links = find_nearest_in_radius(boxes).where(col("smallest") <= TIE_DEGREES)
    islands = stage(boxes.join(links, "shape_id", "left_anti"))
    if not islands.isEmpty():
        links = links.union(
            find_nearest_in_radius(stage(_with_search_radius(islands, boxes)))
        )
    return links.drop("smallest")


def _with_search_radius(islands: DataFrame, boxes: DataFrame) -> DataFrame:
    """Set each island's search radius (``reach``) to its distance from a point on a nearby shape.

    At every grid level, each cell is aggregated to two representative shapes, and an island probes
    the four cells around its nearest grid corner. At the coarsest level these cover the whole map.
    """
    size = greatest(*(col(high) - col(low) for low, high in _AXES))
    extent = greatest(*(F.max(high) - F.min(low) for low, high in _AXES))
    lengths = (
        max(length, TIE_DEGREES)
        for length in boxes.agg(F.min(size), extent * 2).first()
    )
    finest, coarsest = (math.ceil(math.log(length, CELL_GROWTH)) for length in lengths)
    cell_size = F.pow(CELL_GROWTH, col("level"))
    keys = ["level", "cell_x", "cell_y"]

    def to_grid(df: DataFrame, offsets: list[float]) -> DataFrame:
        df = df.withColumn("level", explode_range(finest, coarsest + 1))
        for axis in "xy":
            cells = (floor(col(axis) / cell_size + offset) for offset in offsets)
            df = df.withColumn(f"cell_{axis}", explode(array(*cells)))
        return df

    point = struct("shape_id", "x", "y")
    points = array(F.min(point), F.max(point)).alias("points")
    joined = to_grid(islands, [-0.5, 0.5]).join(
        to_grid(boxes, [0]).groupBy(*keys).agg(points), keys
    )
    pairs = joined.withColumn("other", explode("points")).where(
        "other.shape_id != shape_id"
    )
    distance = hypot(col("x") - col("other.x"), col("y") - col("other.y"))
    return pairs.groupBy(*islands.drop("reach").columns).agg(
        F.min(distance).alias("reach")
    )


def _read_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for shape_id, geometry in zip(*batch.to_pydict().values()):
            if (outline := outline_of(geometry)) is not None:
                points = outline[:, :2]
                coordinates = *points.min(axis=0), *points.max(axis=0), *points[0]
                rows.append(
                    dict(zip(_SHAPE.names, (shape_id, *coordinates, outline.tobytes())))
                )
        yield pa.RecordBatch.from_pylist(rows, _SHAPE)


def _find_candidates_in_radius(searching: DataFrame, boxes: DataFrame) -> DataFrame:
    """Pair each query shape with its nearest-neighbour candidates within its search radius."""
    own, other = col("own"), col("other")
    box_gap = hypot(
        *(
            greatest(own[low] - other[high], other[low] - own[high], lit(0))
            for low, high in _AXES
        )
    )
    in_radius = (own["shape_id"] != other["shape_id"]) & (
        box_gap <= own["reach"] + 2 * TIE_DEGREES
    )
    pairs = stage(
        _sharing_a_cell(searching, boxes)
        .where(in_radius)
        .select(
            own["shape_id"].alias("shape_id"),
            other["shape_id"].alias("neighbour_id"),
            box_gap.alias("at_least"),
            hypot(own["x"] - other["x"], own["y"] - other["y"]).alias("at_most"),
        )
    )
    # Prune candidates whose bounding box is further away than a point on another candidate.
    bounds = pairs.groupBy("shape_id").agg(F.min("at_most").alias("bound"))
    within_bound = col("at_least") <= col("bound") + 2 * TIE_DEGREES
    return (
        pairs.join(bounds, "shape_id")
        .where(within_bound)
        .select(pairs.columns[:2])
        .distinct()
    )


def _sharing_a_cell(searching: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each ``own`` box, buffered by its search radius, to ``other`` boxes on grid cell.

    There is one grid level per power of two. Each box is indexed at the finest level where it spans
    at most four cells, and probes that level and all coarser ones, so any mix of sizes is handled.
    """
    margin = col("reach") + 2 * TIE_DEGREES
    size = greatest(*(col(high) - col(low) for low, high in _AXES)) + 2 * margin
    sides = union_with_label("side", {"own": searching, "other": boxes})
    with_level = sides.withColumn("home", ceil(log2(size)))
    levels = with_level.agg(collect_set("home")).first()[0]

    def to_grid(df: DataFrame, own_is_probe: Column, name: str) -> DataFrame:
        cell_size = F.pow(2, col("level"))
        for low, high in _AXES:
            first = floor((col(low) - margin) / cell_size)
            last = floor((col(high) + margin) / cell_size)
            df = df.withColumn(f"cell_{high}", explode_range(first, last))
        box = struct(*boxes.columns).alias(name)
        keys = own_is_probe.alias("own_visits"), "level", "cell_east", "cell_north"
        return df.select(*keys, box)

    is_own = col("side") == "own"
    own_is_probe = col("own_visits")
    probes = with_level.withColumn("level", explode_literals(levels)).where(
        col("level") >= col("home")
    )
    grid_index = to_grid(with_level.withColumn("level", col("home")), ~is_own, "host")
    joined = lookup_join(
        to_grid(probes, is_own, "guest"), grid_index, grid_index.columns[:-1]
    )
    return joined.where(isnotnull("host")).select(
        when(own_is_probe, col("guest")).otherwise(col("host")).alias("own"),
        when(own_is_probe, col("host")).otherwise(col("guest")).alias("other"),
    )


def _measure(pairs: DataFrame, shapes: DataFrame) -> DataFrame:
    @arrow_udf("double")
    def gap(own: pa.Array, other: pa.Array) -> pa.Array:
        sides = (
            (
                np.frombuffer(outline.as_py()).reshape(-1, OUTLINE_COLUMNS)
                for outline in side
            )
            for side in (own, other)
        )
        return pa.array(map(gap_between, *sides), pa.float64())

    outlines = shapes.select("shape_id", "outline")
    with_neighbour_outline = pairs.join(
        outlines.toDF("neighbour_id", "other"), "neighbour_id"
    )
    joined = repartition_for_fanout(with_neighbour_outline, "shape_id").join(
        outlines, "shape_id"
    )
    return joined.select(
        "shape_id", "neighbour_id", gap("outline", "other").alias("gap_degrees")
    )
