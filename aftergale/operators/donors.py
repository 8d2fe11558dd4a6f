"""Find each shape's nearest donors in the adjacency graph, with no limit on path length.

The graph is partitioned into compact spatial zones. Each task runs a multi-source breadth-first
search over one zone and year, and paths leaving the zone become messages to neighbouring zones in
the next iteration. A path therefore costs one iteration per zone crossed rather than per hop, and
only zones with new messages are searched again. A year's months are encoded as one bitmask.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    floor,
    lit,
    pmod,
    row_number,
    stack,
    xxhash64,
)

from aftergale.functions.columns import explode_range
from aftergale.functions.geometry import bounding_box_centre
from aftergale.operators.numbering import number_rows, unpack_row
from aftergale.operators.tables import repartition_for_fanout, union_by_name
from aftergale.storage.scratch import stage, staged

_SEARCH = ["zone", "year"]
_REACHED = ["year", "shape_id", "donor", "hops", "months"]


@dataclass(frozen=True)
class ZoningConfig:
    """Per-task size limits. Neither setting affects the results."""

    shapes: int = 2048
    # Above this many messages per year, a skewed zone (e.g. near a hub) splits donors across tasks.
    offers: int = 1 << 14


def nearest_donors(
    donors: DataFrame,
    links: DataFrame,
    boundaries: DataFrame | None = None,
    zoning: ZoningConfig = ZoningConfig(),
) -> DataFrame:
    """Return each ``donor`` with the fewest ``hops`` in some month, per ``shape_id`` and ``year``.

    Each row of ``donors`` has a ``shape_id``, ``year`` and ``month``. Links are undirected. Bit m
    of ``months`` represents month m. The ``geometry`` column of ``boundaries`` is used only to
    co-locate nearby shapes in a zone; without it, shapes are partitioned in id order.
    """
    endpoints = stack(lit(2), "shape_id", "neighbour_id", "neighbour_id", "shape_id")
    edges = stage(links.select(endpoints.alias("shape_id", "neighbour_id")).distinct())
    shapes = edges.select("shape_id").union(donors.select("shape_id")).distinct()
    zones = stage(_assign_zones(shapes, boundaries, zoning.shapes))
    next_zones = zones.toDF("neighbour_id", "next_zone")
    zoned_edges = stage(edges.join(zones, "shape_id").join(next_zones, "neighbour_id"))
    cut_edges = zoned_edges.filter("zone != next_zone").drop("zone")
    inner = (
        zoned_edges.filter("zone = next_zone")
        .groupBy("zone", "shape_id")
        .agg(collect_list("neighbour_id").alias("neighbours"))
    )

    month_bit = call_function("shiftleft", lit(1), col("month"))
    donor_months = donors.groupBy("shape_id", "year").agg(
        bit_or(month_bit).alias("months")
    )
    seeds = donor_months.withColumns({"donor": col("shape_id"), "hops": lit(0)})
    messages = updates = stage(seeds.join(zones, "shape_id").select("zone", *_REACHED))
    has_updates = not cut_edges.isEmpty()
    while has_updates:
        with staged(
            messages.join(updates.select(_SEARCH).distinct(), _SEARCH)
        ) as active:
            updates = stage(
                _filter_new_messages(
                    _outgoing_messages(_search(active, inner, zoning), cut_edges),
                    messages,
                )
            )
        messages = messages.union(updates)
        has_updates = not updates.isEmpty()
    return _search(messages, inner, zoning)


def _assign_zones(
    shapes: DataFrame, boundaries: DataFrame | None, size: int
) -> DataFrame:
    """Partition shapes into strips and then zones by row count, so outliers cause no skew."""
    per_strip = size * max(math.ceil(math.sqrt(shapes.count() / size)), 1)
    if boundaries is None or "geometry" not in boundaries.columns:
        boundaries = shapes.limit(0).withColumn("geometry", lit(""))
    centres = boundaries.select("shape_id", "geometry").withColumns(
        bounding_box_centre("geometry")
    )
    with_centres = shapes.join(centres.drop("geometry"), "shape_id", "left")
    by_longitude = number_rows(
        with_centres, *map(col, ("longitude", "latitude", "shape_id"))
    )
    strip = floor(col("number") / per_strip)
    latitude_rank = (
        row_number().over(Window.partitionBy(strip).orderBy("latitude", "number")) - 1
    )
    zone = floor((strip * per_strip + latitude_rank) / size).alias("zone")
    return unpack_row(by_longitude, {"number": col("number")}).select("shape_id", zone)


def _outgoing_messages(reached: DataFrame, cut_edges: DataFrame) -> DataFrame:
    """Build the messages that shapes on a zone boundary send to neighbours in other zones."""
    next_hop = {"shape_id": col("neighbour_id"), "hops": col("hops") + 1}
    messages = reached.join(cut_edges, "shape_id").withColumns(next_hop)
    return messages.select(col("next_zone").alias("zone"), *_REACHED)


def _filter_new_messages(incoming: DataFrame, known: DataFrame) -> DataFrame:
    """Deduplicate ``incoming`` messages against ``known`` ones, keeping only new months."""
    combined = incoming.withColumn("old", lit(0)).union(
        known.withColumn("old", col("months"))
    )
    merged = combined.groupBy(*_SEARCH, "shape_id", "donor", "hops").agg(
        bit_or("months").bitwiseXOR(bit_or("old")).alias("months")
    )
    return merged.filter("months != 0")


def _search(offers: DataFrame, inner: DataFrame, zoning: ZoningConfig) -> DataFrame:
    """Propagate the messages in ``offers`` within each zone, salting large zones by donor.

    A task with only a subset of a zone's donors also receives all messages with the donor removed.
    These aggregate to a few rows per shape and show where another donor is nearer.
    """
    part_count = ceil(count("*") / zoning.offers).alias("parts")
    searches = offers.groupBy(_SEARCH).agg(part_count)
    tasks = searches.withColumn("part", explode_range(0, col("parts") - 1))
    salted = offers.join(searches, _SEARCH).withColumn(
        "part", pmod(xxhash64("donor"), "parts")
    )
    bounds = offers.groupBy(*_SEARCH, "shape_id", "hops").agg(
        bit_or("months").alias("months")
    )
    task_bounds = bounds.join(tasks.filter("parts > 1"), _SEARCH)
    rows = repartition_for_fanout(
        union_by_name(salted, task_bounds, inner.join(tasks, "zone")), *_SEARCH, "part"
    )
    return rows.groupBy(*_SEARCH, "part").applyInArrow(
        _search_zone, offers.select(_REACHED).schema
    )


def _search_zone(rows: pa.Table) -> pa.Table:
    """Search one zone breadth-first, keeping the nearest donors for each shape and month."""
    neighbours = {}
    queue = defaultdict(lambda: defaultdict(int))
    for row in rows.to_pylist():
        if row["neighbours"] is None:
            queue[row["hops"]][row["shape_id"], row["donor"]] |= row["months"]
        else:
            neighbours[row["shape_id"]] = row["neighbours"]
    year = rows["year"][0].as_py()
    visited = defaultdict(int)
    reached = []
    while queue:
        hops = min(queue)
        messages = queue.pop(hops).items()
        frontier = [
            (shape, donor, months & ~visited[shape])
            for (shape, donor), months in messages
        ]
        for shape, _, months in frontier:
            visited[shape] |= months
        for shape, donor, months in frontier:
            if months and donor is not None:
                reached.append(dict(zip(_REACHED, (year, shape, donor, hops, months))))
            for neighbour in neighbours.get(shape, ()):
                if unvisited_months := months & ~visited[neighbour]:
                    queue[hops + 1][neighbour, donor] |= unvisited_months
    return pa.Table.from_pylist(reached, rows.select(_REACHED).schema)
