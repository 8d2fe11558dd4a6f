"""Approximate nearest neighbour search by cosine similarity, using multiprobe p-stable LSH.

For unit vectors, the largest cosine is the smallest distance. Each vector is routed to its bucket
in every hash table, and each query to the buckets it probes. Buckets are partitioned into cells of
bounded size, in which a task ranks the candidates exactly; the per-cell top matches are merged.

The tables are tuned for a search radius. A query whose k-th neighbour lies beyond it is retried
with tables for a larger radius, so queries in sparse and dense regions have the same recall.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    exists,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from aftergale.functions.columns import explode_range
from aftergale.llm import arrays
from aftergale.llm.cosine import MATCH_ARROW_SCHEMA, Vectors, top_k_matches
from aftergale.llm.index_shape import (
    MAX_DISTANCE,
    IndexSettings,
    IndexShape,
    tune_index_shape,
)
from aftergale.operators.joins import lookup_join
from aftergale.operators.tables import (
    repartition_for_fanout,
    literal_table,
    union_with_label,
)
from aftergale.storage.scratch import stage

# Minimum search radius, used to find exact duplicates.
_MIN_RADIUS = 1e-3
# One search round covers the queries that need up to this multiple of the median radius.
_RADIUS_SPREAD = 1.5
# Once the radius covers every sampled k-th neighbour distance, it grows by this factor.
_RADIUS_GROWTH_FACTOR = 4
_QUERIES_PER_PASS = 128
_MATCH_SCHEMA = from_arrow_schema(MATCH_ARROW_SCHEMA)


class _DistanceSample(NamedTuple):
    """Exact k-th neighbour distances and pairwise distances for a sample of vectors."""

    to_last: np.ndarray
    between: np.ndarray

    def radius_after(self, previous_radius: float) -> float:
        """Return a radius covering most queries for which ``previous_radius`` was too small."""
        required_radii = np.maximum(self.to_last, _MIN_RADIUS)
        remaining = required_radii[required_radii > previous_radius]
        if not len(remaining):
            return _RADIUS_GROWTH_FACTOR * previous_radius or MAX_DISTANCE
        return float(
            remaining[remaining <= _RADIUS_SPREAD * np.median(remaining)].max()
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; others are ignored. The score is the
    exact cosine similarity, ties go to the smaller ID, and a query never matches its own ID. Each
    query gets ``k`` vectors of the same dimension, or all of them if there are fewer.

    A row is skipped if its ID is null, or if its vector is null, empty or zero or contains a null
    or non-finite component. Rows are deduplicated by ID, keeping the smallest vector. If either
    input is empty, so is the result.
    """
    indexed = stage(_get_valid_vectors(vectors))
    top_k = _merge_top_k(literal_table(vectors.sparkSession, [], _MATCH_SCHEMA), k)
    size = indexed.count()
    if not size:
        return top_k
    distances = _sample_distances(indexed, k, settings.tuning_sample)
    pending_queries = stage(_get_valid_vectors(queries))
    radius = 0.0
    max_radius = MAX_DISTANCE
    while max_radius is not None:
        radius = min(distances.radius_after(radius), max_radius)
        shape = tune_index_shape(radius, distances.between, size, settings)
        matches = _search(indexed, pending_queries, size, shape, k, settings)
        top_k = stage(_merge_top_k(matches.unionByName(top_k.drop("rank")), k))
        with_distance = pending_queries.join(
            _kth_neighbour_distances(top_k, k), "id", "left"
        ).fillna(MAX_DISTANCE, "distance")
        unresolved = stage(with_distance.where(col("distance") > radius))
        pending_queries = unresolved.drop("distance")
        max_radius = unresolved.agg(F.max("distance")).first()[0]
        settings = replace(settings, seed=settings.seed + 1)
    return top_k


def _get_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_rows = rows.where(
        isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    )
    by_id = valid_rows.groupBy(col("vec_id").cast("bigint").alias("id"))
    return by_id.agg(F.min(vector).alias("vector")).withColumn(
        "length", F.size("vector")
    )


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge matches across all hash tables and tasks. Each task shuffles only its top ``k``."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = dense_rank().over(rank_window).alias("rank")
    ranked = matches.select("query_id", rank, "vec_id", "score")
    return ranked.where(col("rank") <= k).distinct()


def _kth_neighbour_distances(ranked: DataFrame, k: int) -> DataFrame:
    """Return the ``distance`` to the k-th neighbour for each query that has ``k`` matches."""
    distance = least(sqrt(F.abs(2 - 2 * col("score"))), lit(MAX_DISTANCE))
    kth_matches = ranked.where(col("rank") == k)
    return kth_matches.select(col("query_id").alias("id"), distance.alias("distance"))


def _sample_distances(indexed: DataFrame, k: int, sample_size: int) -> _DistanceSample:
    sampled_rows = indexed.orderBy(xxhash64("id")).limit(sample_size).toArrow()
    samples = {
        length: Vectors.of(rows) for length, rows in _group_by_length(sampled_rows)
    }
    exact_top_k = _merge_top_k(
        indexed.mapInArrow(partial(_brute_force_search, samples, k), _MATCH_SCHEMA), k
    )
    cosines = [
        (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
        for _, unit_vectors in samples.values()
    ]
    pairwise_distances = np.sqrt(2 - 2 * np.concatenate(cosines).clip(-1, 1))
    return _DistanceSample(
        _kth_neighbour_distances(exact_top_k, k).toArrow()["distance"].to_numpy(),
        pairwise_distances,
    )


def _group_by_length[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows,
) -> Iterator[tuple[int, Rows]]:
    for length in pc.unique(rows["length"]).to_pylist():
        yield length, rows.filter(pc.equal(rows["length"], length))


def _brute_force_search(
    samples: dict[int, Vectors], k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for length, rows in chain.from_iterable(map(_group_by_length, batches)):
        if length in samples:
            all_pairs = [(np.arange(len(samples[length].ids)), np.arange(len(rows)))]
            yield from top_k_matches(
                samples[length], Vectors.of(rows), all_pairs, k
            ).to_batches()


def _search(
    indexed: DataFrame,
    queries: DataFrame,
    size: int,
    shape: IndexShape,
    k: int,
    settings: IndexSettings,
) -> DataFrame:
    """Find the top matches in each cell, splitting oversized cells into a grid of tasks."""
    cells = math.ceil(size * shape.tables / settings.cell_rows)

    def get_bucket_keys(unit_vectors: np.ndarray) -> np.ndarray:
        return shape.hashes(unit_vectors.shape[1], settings.seed).buckets(unit_vectors)

    def get_probe_keys(unit_vectors: np.ndarray) -> np.ndarray:
        return shape.hashes(unit_vectors.shape[1], settings.seed).probes(
            unit_vectors, shape.probes
        )

    def route_rows(
        rows: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        schema = f"{rows.schema.toDDL()}, cell bigint, keys array<bigint>"
        return rows.mapInArrow(partial(_route_to_cells, keys_of, cells), schema)

    def count_splits(side: str) -> Column:
        return ceil(count_if(col("side") == side) / (2 * settings.cell_rows)).alias(
            side
        )

    index_rows = route_rows(indexed, get_bucket_keys)
    query_rows = route_rows(queries, get_probe_keys)
    sides = {"slices": index_rows.select("cell"), "turns": query_rows.select("cell")}
    split_counts = stage(
        union_with_label("side", sides).groupBy("cell").agg(*map(count_splits, sides))
    )

    def salt_and_group(rows: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        with_splits = lookup_join(rows, split_counts, ["cell"]).where(
            col(replica_col) > 0
        )
        salted = with_splits.withColumn(salt_col, pmod(xxhash64("id"), col(salt_col)))
        replicated = salted.withColumn(
            replica_col, explode_range(lit(0).cast("bigint"), col(replica_col) - 1)
        )
        return repartition_for_fanout(replicated, "length", "cell", *sides).groupBy(
            "length", "cell", *sides
        )

    cogrouped = salt_and_group(index_rows, "slices", "turns").cogroup(
        salt_and_group(query_rows, "turns", "slices")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _search_cell(left, right, k), _MATCH_SCHEMA
    )


def _route_to_cells(
    keys_of: Callable[[np.ndarray], np.ndarray],
    cells: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per cell that its bucket keys hash to, along with that cell's keys."""
    for _, batch in chain.from_iterable(map(_group_by_length, batches)):
        for start in range(0, len(batch), _QUERIES_PER_PASS):
            rows = batch[start : start + _QUERIES_PER_PASS]
            keys = keys_of(Vectors.of(rows).units).reshape(len(rows), -1)
            row_indices = np.repeat(np.arange(len(rows)), keys.shape[1])
            cell_ids = (arrays.mix64(keys.ravel()) % cells).astype(np.int64)
            order = np.lexsort((cell_ids, row_indices))
            offsets = arrays.run_offsets(row_indices, cell_ids[order])
            first_indices = order[offsets[:-1]]
            routed = rows.take(row_indices[first_indices]).append_column(
                "cell", pa.array(cell_ids[first_indices])
            )
            yield routed.append_column(
                "keys", arrays.to_list_array(keys.ravel()[order], offsets)
            )


def _search_cell(index_rows: pa.Table, query_rows: pa.Table, k: int) -> pa.Table:
    if not len(index_rows) or not len(query_rows):
        return MATCH_ARROW_SCHEMA.empty_table()
    index_buckets = _group_by_bucket(index_rows)
    query_buckets = _group_by_bucket(query_rows)
    blocks = (
        (query_buckets[key], index_buckets[key])
        for key in index_buckets.keys() & query_buckets.keys()
    )
    return top_k_matches(Vectors.of(query_rows), Vectors.of(index_rows), blocks, k)


def _group_by_bucket(rows: pa.Table) -> dict[int, np.ndarray]:
    """Map each bucket key to the indices of the rows that contain it."""
    key_lists = rows["keys"].combine_chunks()
    keys = key_lists.flatten().to_numpy()
    row_indices = key_lists.value_parent_indices().to_numpy()
    order = np.argsort(keys)
    starts = arrays.run_offsets(keys[order])[:-1]
    return dict(
        zip(keys[order[starts]].tolist(), np.split(row_indices[order], starts[1:]))
    )
