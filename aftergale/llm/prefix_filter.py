"""Exact prefix filtering for set similarity joins, without enumerating all pairs.

All shingles are sorted in one global order. The number of shingles remaining in each set from the
first shared shingle bounds the overlap of two sets, and therefore the size of a matching set (Xiao
et al., "Efficient similarity joins for near duplicate detection", 2008). There are no false
negatives under any order. Sorting the rarest shingles first prunes pages that share only a
template, because too few shingles remain once the template's shingles are reached.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aftergale.llm import arrays
from aftergale.llm.rows import coalesce_narrow_table
from aftergale.operators.joins import lookup_join
from aftergale.storage.scratch import stage, staged


def build_candidate_lookup(
    codes: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> Callable[[int], np.ndarray]:
    """Build a task-local lookup from a set to those whose similarity may reach ``threshold``.

    ``codes`` concatenates each set's shingle codes in ascending order, and ``sizes`` gives the
    number of codes per set.
    """
    set_ids, doc_freqs = arrays.parent_indices(sizes), np.bincount(codes)
    codes = codes[np.argsort(set_ids * len(sizes) + doc_freqs[codes], kind="stable")]
    remaining = arrays.lengths_to_offsets(sizes)[set_ids + 1] - np.arange(len(codes))
    prefix_mask = _in_prefix(remaining, sizes[set_ids], threshold) & (
        doc_freqs[codes] > 1
    )
    codes, set_ids, remaining = (
        codes[prefix_mask],
        set_ids[prefix_mask],
        remaining[prefix_mask],
    )
    max_sizes = _max_candidate_size(remaining, sizes[set_ids], threshold)
    min_size_by_code = np.full(len(doc_freqs), sizes.max())
    np.minimum.at(min_size_by_code, codes, sizes[set_ids])
    can_match = max_sizes >= min_size_by_code[codes]
    codes, set_ids, max_sizes = (
        codes[can_match],
        set_ids[can_match],
        max_sizes[can_match],
    )

    set_offsets = np.searchsorted(set_ids, np.arange(len(sizes) + 1))
    postings = np.argsort(codes)
    posting_counts = np.bincount(codes)
    posting_offsets = arrays.lengths_to_offsets(posting_counts)

    def get_candidates(set_id: int) -> np.ndarray:
        prefix = slice(set_offsets[set_id], set_offsets[set_id + 1])
        lengths = posting_counts[codes[prefix]]
        matches = postings[
            arrays.concat_ranges(posting_offsets[codes[prefix]], lengths)
        ]
        size_filter = sizes[set_ids[matches]] <= np.repeat(max_sizes[prefix], lengths)
        return set_ids[matches[size_filter & (sizes[set_id] <= max_sizes[matches])]]

    return get_candidates


def find_candidate_tiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each ``node`` with every ``partner`` tile that may contain a new match for it.

    ``sets`` has one row per node, with its ``group``, ``tile``, ``shingles``, the ``leader`` of its
    current connected component, and ``in_core`` (whether it is in the tiles that share one leader).
    """
    with staged(sets) as staged_sets:
        prefixes = stage(_get_prefix_shingles(staged_sets, threshold))
    # Filter on per-shingle aggregates first to avoid joining a frequent shingle to every tile.
    prefiltered = stage(_join_candidates(prefixes).select(prefixes.columns))
    candidates = _join_candidates(prefiltered, col("tile").alias("partner"))
    return stage(
        coalesce_narrow_table(candidates.select("group", "node", "partner").distinct())
    )


def _in_prefix[N: (np.ndarray, Column)](
    remaining: N, size: N, threshold: Fraction
) -> N:
    return remaining * threshold.denominator >= size * threshold.numerator


def _max_candidate_size[N: (np.ndarray, Column)](
    remaining: N, size: N, threshold: Fraction
) -> N:
    return (
        remaining * (threshold.numerator + threshold.denominator) / threshold.numerator
        - size
    )


def _get_prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``shingle`` that could be the first one a node shares with a similar set."""
    exploded = sets.select("group", "node", explode("shingles").alias("shingle"))
    hashed = exploded.select("node", xxhash64("group", "shingle").alias("shingle"))
    shared_counts = stage(hashed.groupBy("shingle").count().filter(col("count") > 1))
    key_loads = shared_counts.toDF("shingle", "row_count")
    with_counts = lookup_join(hashed, shared_counts, ["shingle"], lambda: key_loads)
    by_count_desc = sort_array(collect_list(struct("count", "shingle")), asc=False)
    shared = (
        with_counts.dropna()
        .groupBy("node")
        .agg(by_count_desc["shingle"].alias("shared"))
    )

    with_sizes = sets.withColumn("size", F.size("shingles").cast("bigint")).drop(
        "shingles"
    )
    entries = with_sizes.join(shared, "node").select(
        *with_sizes.columns, posexplode("shared").alias("later", "shingle")
    )
    remaining = col("later").cast("bigint") + 1
    size = col("size")
    prefixes = entries.filter(_in_prefix(remaining, size, threshold))
    return prefixes.withColumn(
        "largest", _max_candidate_size(remaining, size, threshold)
    ).drop("later")


def _join_candidates(prefixes: DataFrame, *by: Column) -> DataFrame:
    """Join each prefix entry to the groups of sets that share its shingle and may hold a match."""
    core_flag = explode(
        when(col("in_core"), lit([False])).otherwise(lit([False, True]))
    )
    grouped = prefixes.withColumn("in_core", core_flag).groupBy(
        "shingle", "in_core", *by
    )
    summaries = grouped.agg(
        F.min("size").alias("least_size"),
        F.max("largest").alias("most_size"),
        F.min("leader").alias("first"),
        F.max("leader").alias("last"),
    )
    shingle_window = Window.partitionBy("shingle")
    multi_leader = F.min("first").over(shingle_window) < F.max("last").over(
        shingle_window
    )
    lookup = stage(
        summaries.withColumn("divided", multi_leader).filter("divided").drop("divided")
    )
    size_filter = (col("least_size") <= col("largest")) & (
        col("size") <= col("most_size")
    )
    is_new_link = (col("first") != col("leader")) | (col("last") != col("leader"))
    return lookup_join(prefixes, lookup, ["shingle", "in_core"]).filter(
        size_filter & is_new_link
    )
