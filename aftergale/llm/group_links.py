"""Find connected components over groups of link candidates without materialising all pairs.

Members are partitioned into tiles of bounded size. A task traverses one or two tiles, comparing
only members that are not yet connected, and returns a spanning forest. Oversized groups take two
passes. First, every tile is compared with the first tile, which connects any large cluster of near
duplicates at linear cost. Then members outside the group's largest component are compared with the
rest: exhaustively if they are few, otherwise only where a candidate filter allows a link. No link
is lost, and two members of that component are never compared.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from aftergale.functions.columns import explode_range
from aftergale.llm import arrays
from aftergale.llm.rows import coalesce_narrow_table
from aftergale.operators.graph import connected_components
from aftergale.operators.tables import repartition_for_fanout
from aftergale.storage.scratch import stage

# Takes a row index and candidate indices within a tile pair; returns which candidates are linked.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
LinkPredicateFactory = Callable[[pa.RecordBatch], LinkPredicate]
# Takes tiled members; returns each ``group`` and ``node`` with every ``partner`` tile to compare.
CandidateFilter = Callable[[DataFrame], DataFrame]

# A group of up to this many tiles fits in one task. Larger groups are considered oversized.
TILES_PER_PAIR = 2
_TILE_PAIR_KEY = ("group", "host", "guest")
_LINKS_PER_BATCH = 10_000


def find_connected_components(
    members: DataFrame,
    nodes: DataFrame,
    test_among: LinkPredicateFactory,
    candidate_filter: CandidateFilter | None = None,
) -> DataFrame:
    """Return the component ``leader`` of each ``node`` that has at least one link.

    ``members`` lists each ``group`` of a ``node`` and the ``share`` of a tile the node occupies.
    ``nodes`` holds the columns that ``test_among`` needs to compare the rows of a tile pair.
    """
    groups = _stage_shared_groups(members)
    tiled = _assign_initial_tiles(members, groups)
    leaders = connected_components(
        _compare_tile_pairs(_with_all_tile_pairs(tiled.join(nodes, "node")), test_among)
    )
    if groups.filter(_is_oversized_group()).isEmpty():
        return leaders

    remaining = tiled.filter(_is_oversized_group() & (col("tile") > 0)).select(
        members.columns
    )
    labelled = remaining.join(leaders, "node", "left").withColumn(
        "leader", coalesce("leader", "node")
    )
    retiled = stage(
        coalesce_narrow_table(
            _retile_disconnected_groups(stage(coalesce_narrow_table(labelled)))
        )
    )
    needs_filter = (col("hosts") > TILES_PER_PAIR) & lit(candidate_filter is not None)
    assignments = _with_all_tile_pairs(
        retiled.filter(~needs_filter).join(nodes, "node")
    )
    if not retiled.filter(needs_filter).isEmpty():
        candidates = retiled.join(
            candidate_filter(retiled.filter(needs_filter)), ["group", "node"]
        )
        assignments = assignments.unionByName(candidates.join(nodes, "node"))
    return connected_components(
        _compare_tile_pairs(assignments, test_among).union(
            leaders.select("node", "leader")
        )
    )


def find_candidate_clusters(
    members: DataFrame, nodes: DataFrame, test_among: LinkPredicateFactory
) -> DataFrame:
    """Like ``find_connected_components``, but merge oversized groups untested, to split later."""
    groups = _stage_shared_groups(members)
    tiled = _assign_initial_tiles(members, groups.filter(~_is_oversized_group()))
    links = _compare_tile_pairs(
        _with_all_tile_pairs(tiled.join(nodes, "node")), test_among
    )
    oversized = groups.filter(_is_oversized_group())
    if not oversized.isEmpty():
        links = links.union(
            members.join(oversized, "group").select("node", "first").distinct()
        )
    return connected_components(links)


def _stage_shared_groups(members: DataFrame) -> DataFrame:
    """Stage multi-member groups, so joins shuffle both sides and Spark can split skewed groups."""
    n_tiles = ceil(F.sum("share")).alias("tiles")
    min_node = F.min("node").alias("first")
    groups = members.groupBy("group").agg(n_tiles, min_node, count("*").alias("size"))
    return stage(coalesce_narrow_table(groups.filter(col("size") > 1).drop("size")))


def _is_oversized_group() -> Column:
    return col("tiles") > TILES_PER_PAIR


def _assign_initial_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    tile = _hash_to_tile(col("tiles"), seed=0)
    tile_columns = {"tile": tile, "hosts": lit(1), "leader": col("node")}
    return members.join(groups.select("group", "tiles"), "group").withColumns(
        tile_columns
    )


def _hash_to_tile(n_tiles: Column, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "group", "node"), n_tiles)


def _retile_disconnected_groups(members: DataFrame) -> DataFrame:
    """Reassign tiles in groups with multiple components, placing the largest component last."""
    components = members.groupBy("group", "leader").agg(F.sum("share").alias("share"))
    largest = F.max(struct("share", "leader"))
    groups = components.groupBy("group").agg(
        count("*").alias("components"),
        largest["leader"].alias("core"),
        ceil(largest["share"]).alias("guests"),
        ceil(F.sum("share") - largest["share"]).alias("hosts"),
    )
    disconnected = stage(
        coalesce_narrow_table(groups.filter(col("components") > 1).drop("components"))
    )
    n_other_tiles = col("hosts")
    n_core_tiles = col("guests")
    in_core = col("leader") == col("core")
    tile = when(in_core, n_other_tiles + _hash_to_tile(n_core_tiles, seed=1)).otherwise(
        _hash_to_tile(n_other_tiles, seed=1)
    )
    tile_columns = {
        "tile": tile,
        "tiles": n_other_tiles + n_core_tiles,
        "in_core": in_core,
    }
    return members.join(disconnected, "group").withColumns(tile_columns)


def _with_all_tile_pairs(members: DataFrame) -> DataFrame:
    """Pair each of a group's first ``hosts`` tiles with every tile in the group."""
    n_partners = when(col("tile") < col("hosts"), col("tiles")).otherwise(col("hosts"))
    return members.withColumn("partner", explode_range(0, n_partners - 1))


def _compare_tile_pairs(
    assignments: DataFrame, test_among: LinkPredicateFactory
) -> DataFrame:
    """Compare members within each (``tile``, ``partner``) pair and return links between leaders."""
    paired = assignments.withColumns(
        {"host": least("tile", "partner"), "guest": greatest("tile", "partner")}
    )
    partitioned = repartition_for_fanout(paired, *_TILE_PAIR_KEY).sortWithinPartitions(
        *_TILE_PAIR_KEY, "node"
    )
    links = partitioned.mapInArrow(
        partial(_link_tile_pair_batches, test_among), "src bigint, dst bigint"
    )
    return coalesce_narrow_table(links.distinct())


def _link_tile_pair_batches(
    test_among: LinkPredicateFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    links = []
    for _, slices in groupby(_split_by_tile_pair(batches), key=itemgetter(0)):
        tile_pair = pa.concat_batches([rows for _, rows in slices])
        links += spanning_links(tile_pair["leader"].to_numpy(), test_among(tile_pair))
        if len(links) >= _LINKS_PER_BATCH:
            yield _links_to_batch(links)
            links = []
    yield _links_to_batch(links)


def _split_by_tile_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, pa.RecordBatch]]:
    for batch in batches:
        keys = np.stack([batch[name].to_numpy() for name in _TILE_PAIR_KEY])
        for start, stop in pairwise(arrays.run_offsets(*keys).tolist()):
            yield keys[:, start].tolist(), batch[start:stop]


def _links_to_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(links, np.int64).reshape(-1, 2).T), ["src", "dst"]
    )


def spanning_links(
    leaders: np.ndarray, is_linked: LinkPredicate
) -> Iterator[tuple[int, int]]:
    """Yield the leader pairs that form a spanning forest over the linked members."""
    unvisited = np.arange(len(leaders))
    while len(unvisited) > 1:
        root = leaders[unvisited[0]]
        is_reached = leaders[unvisited] == root
        frontier, unvisited = unvisited[is_reached].tolist(), unvisited[~is_reached]
        while frontier and len(unvisited):
            linked_leaders = set(
                leaders[unvisited[is_linked(frontier.pop(), unvisited)]].tolist()
            )
            if linked_leaders:
                yield from ((root, leader) for leader in linked_leaders)
                is_reached = np.array(
                    [leader in linked_leaders for leader in leaders[unvisited].tolist()]
                )
                frontier += unvisited[is_reached].tolist()
                unvisited = unvisited[~is_reached]
