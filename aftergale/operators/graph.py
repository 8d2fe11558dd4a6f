"""Iterative graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is staged to shared storage, which truncates lineage and survives executor loss.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    collect_set,
    explode,
    lit,
    stack,
    when,
    xxhash64,
)

from aftergale.operators.joins import lookup_join
from aftergale.storage.scratch import stage

# A task contracts this many Arrow batches of edges at a time, by default a million edges.
BATCHES_PER_CHUNK = 100
# Edges are listed in both directions, so this many fill a chunk. Smaller tasks would need more
# iterations.
EDGES_PER_TASK = 500_000


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each ``from_name`` to its ``final_name`` and count the ``hops``; null for a cycle.

    Uses pointer jumping, which doubles the distance covered in each iteration. As long as any
    unresolved chain terminates, the name nearest its end resolves in the next iteration, so an
    iteration that resolves nothing means only cycles remain.
    """
    is_self_alias = F.col("from_name") == F.col("to_name")
    paths = aliases.select(
        "from_name",
        "to_name",
        (~is_self_alias).cast("bigint").alias("hops"),
        is_self_alias.alias("ended"),
    )
    unresolved_count = None
    while True:
        paths = stage(_jump_pointers(paths))
        previous_count = unresolved_count
        unresolved_count = paths.filter(~F.col("ended")).count()
        if unresolved_count in (0, previous_count):
            break
    return paths.select(
        "from_name",
        when(F.col("ended"), F.col("to_name")).alias("final_name"),
        when(F.col("ended"), F.col("hops")).cast("int").alias("hops"),
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    next_paths = paths.toDF("to_name", "next_name", "next_hops", "next_ended")
    extended = lookup_join(
        paths.filter(~F.col("ended")), next_paths, ["to_name"]
    ).select(
        "from_name",
        coalesce("next_name", "to_name").alias("to_name"),
        (F.col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
        coalesce("next_ended", lit(True)).alias("ended"),
    )
    return paths.filter("ended").unionByName(extended)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(src, dst)`` with its component's ``leader``.

    Pass isolated nodes as self-loops. In each iteration, every task merges the nodes connected by
    its local edges. When tasks assign a node to different leaders, edges between those leaders
    form the next, smaller graph. Leaders are chosen by a hash that is reseeded each iteration,
    which shrinks even a single long path by a constant factor (randomised contraction;
    Bögeholz, Brand and Todor, 2020).
    """
    labels_by_iteration = []
    edges = stage(edges.select("src", "dst"))
    while (edge_count := edges.count()) or not labels_by_iteration:
        num_tasks = max(1, math.ceil(edge_count / EDGES_PER_TASK))
        contracted = stage(
            _contract_edges(edges, num_tasks, seed=len(labels_by_iteration))
        )
        labels_by_iteration.append(contracted.select("node", "leader"))
        edges = contracted.select(
            F.col("leader").alias("src"), explode("rivals").alias("dst")
        )

    labels = labels_by_iteration.pop()
    for earlier_labels in reversed(labels_by_iteration):
        merged = lookup_join(
            earlier_labels, labels.toDF("leader", "successor"), ["leader"]
        )
        labels = stage(
            merged.select("node", coalesce("successor", "leader").alias("leader"))
        )
    return labels


def _contract_edges(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    """Return one row per node with its ``leader`` and other chunks' leaders for it in ``rivals``.

    Sorting co-locates a typical node's edges, splits a high-degree node's edges across tasks, and
    makes chunks deterministic on task retry. A node has at most one ``rivals`` entry per chunk.
    """
    symmetric_edges = edges.select(
        stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    )
    ranked = symmetric_edges.orderBy("src", "dst").withColumns(
        {
            f"{endpoint}_rank": xxhash64(lit(seed), endpoint)
            for endpoint in ("src", "dst")
        }
    )
    node_type = edges.schema["src"].dataType.simpleString()
    local_leaders = ranked.coalesce(num_tasks).mapInArrow(
        _find_local_leaders, f"node {node_type}, leader {node_type}"
    )
    leaders = local_leaders.groupBy("node").agg(collect_set("leader").alias("leaders"))
    leader = array_min("leaders")
    return leaders.select(
        "node", leader.alias("leader"), array_remove("leaders", leader).alias("rivals")
    )


def _find_local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        endpoints = pa.concat_arrays(
            [batch[col] for col in ("src", "dst") for batch in chunk]
        )
        ranks = np.concatenate(
            [batch[col] for col in ("src_rank", "dst_rank") for batch in chunk]
        )
        order = np.argsort(ranks, kind="stable")
        encoded = endpoints.take(order).dictionary_encode()
        node_indices = np.empty(len(endpoints), dtype=np.int64)
        node_indices[order] = encoded.indices
        nodes = encoded.dictionary
        leaders = _lowest_reachable(*np.split(node_indices, 2), len(nodes))
        yield pa.record_batch({"node": nodes, "leader": nodes.take(leaders)})


def _lowest_reachable(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    parent = np.arange(size)
    while not np.array_equal(parent[src], parent[dst]):
        roots = np.stack([parent[src], parent[dst]])
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return parent
