"""Group exact and near-duplicate documents.

1. Documents with identical shingle sets are merged into one node.
2. Nodes that share a MinHash band are compared by their odd sketches, and candidate matches are
   clustered without shuffling any text. An oversized band bucket also forms a cluster.
3. Within a cluster, an exact prefix filter prunes pairs that only share boilerplate. Pairs that
   pass both the prefix and sketch filters are verified on their full shingle sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    explode,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from aftergale.llm import arrays
from aftergale.llm.group_links import (
    LinkPredicate,
    find_candidate_clusters,
    find_connected_components,
)
from aftergale.llm.odd_sketch import MinHasher
from aftergale.llm.prefix_filter import find_candidate_tiles, build_candidate_lookup
from aftergale.llm.rows import document_key, coalesce_narrow_table
from aftergale.llm.words import WORD_PATTERN, Words, apply_text_udf
from aftergale.operators.numbering import unpack_row, pack_row
from aftergale.storage.scratch import stage, staged

# Up to this size, comparing sets directly is cheaper than sorting shingles for the prefix filter.
_SMALL_GROUP_SIZE = 16


@dataclass(frozen=True)
class SimilaritySettings:
    """Criteria for linking two documents, and limits on how many a task compares at a time."""

    shingle_words: int = 5
    # For thresholds far below the default, use a hasher with fewer samples per band.
    min_similarity: float = 0.75
    hasher: MinHasher = MinHasher()
    tile_documents: int = 2048
    tile_bytes: int = 3 << 20

    @property
    def threshold(self) -> Fraction:
        """The minimum similarity as a fraction, for exact integer comparisons."""
        return Fraction(self.min_similarity).limit_denominator()

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle fingerprints and their count."""
        words = Words.split(pc.ascii_lower(texts))
        shingles, counts = words.windows(self.shingle_words, keep_short=True)
        for start, stop in pairwise(arrays.lengths_to_offsets(counts).tolist()):
            shingles[start:stop].sort()
        text_indices = arrays.parent_indices(counts)
        distinct = arrays.run_offsets(text_indices, shingles)[:-1]
        return shingles[distinct], np.bincount(
            text_indices[distinct], minlength=len(texts)
        )

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return the shingle sets as an Arrow list array."""
        shingles, sizes = self.shingle_sets(texts)
        return arrays.to_list_array(
            shingles.view(np.int64), arrays.lengths_to_offsets(sizes)
        )

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, 128-bit set hash, band keys and odd sketch."""
        shingles, sizes = self.shingle_sets(texts)
        samples = self.hasher.samples(shingles, sizes)
        bands = self.hasher.band_keys(samples)
        sketches = self.hasher.sketches(samples)
        sets = (
            shingles[start:stop]
            for start, stop in pairwise(arrays.lengths_to_offsets(sizes))
        )
        row_offsets = np.arange(len(texts) + 1)
        columns = {
            "n_shingles": sizes,
            "set_id": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "bands": arrays.to_list_array(bands.ravel(), row_offsets * bands.shape[1]),
            "sketch": arrays.to_binary_array(
                sketches.ravel(), row_offsets * sketches.shape[1]
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def test_sketches(self, members: pa.RecordBatch) -> LinkPredicate:
        """Build a predicate linking members whose sketches suggest they may meet the threshold."""
        sketches = arrays.get_bytes_and_offsets(members["sketch"])[0].reshape(
            len(members), -1
        )
        min_estimate = self.hasher.lowest_estimate(self.min_similarity)
        return (
            lambda source, targets: self.hasher.estimate(
                sketches[source], sketches[targets]
            )
            >= min_estimate
        )

    def test_sets(self, members: pa.RecordBatch) -> LinkPredicate:
        """Build a predicate linking members that pass ``test_sketches`` and an exact Jaccard check."""
        is_candidate = self.test_sketches(members)
        shingles, sizes = self.shingle_sets(members["text"])
        distinct, codes = np.unique(shingles, return_inverse=True)
        offsets = arrays.lengths_to_offsets(sizes)
        last_seen_in = np.full(len(distinct), -1, np.int32)
        threshold = self.threshold
        candidate_lookup = (
            build_candidate_lookup(codes, sizes, threshold)
            if len(sizes) > _SMALL_GROUP_SIZE
            else None
        )

        def is_linked(source: int, targets: np.ndarray) -> np.ndarray:
            linked = (
                np.isin(targets, candidate_lookup(source))
                if candidate_lookup
                else np.ones(len(targets), bool)
            )
            linked[linked] = is_candidate(source, targets[linked])
            candidates = targets[linked]
            last_seen_in[codes[offsets[source] : offsets[source + 1]]] = source
            is_shared = (
                last_seen_in[
                    codes[arrays.concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == source
            )
            intersection = np.add.reduceat(
                is_shared, arrays.lengths_to_offsets(sizes[candidates])[:-1]
            )
            union = sizes[source] + sizes[candidates] - intersection
            linked[linked] = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            return linked

        return is_linked


def group_near_duplicates(
    documents: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    A document is represented by the distinct word shingles of its whole ASCII-lowercased text; a
    text shorter than a shingle counts as one. Two documents are linked if their Jaccard similarity
    meets the threshold. ``component_id`` is the smallest ``doc_id`` in the connected component, and
    ``kept`` is true if it equals the row's own ``doc_id``.

    A null text or one without words has an empty set and is never linked. Rows that share a
    ``doc_id`` are each assigned by their own text, so duplicate rows get the same result. A null
    ``doc_id`` is the smallest only if the component has no other ID. Other columns are dropped, and
    empty input gives empty output.
    """
    return _assign_duplicate_groups(documents, likeness).select(
        "document.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as kept, with all their columns.

    Exactly one row per group is retained. Ties on the smallest ID are broken by the smallest text
    hash, then arbitrarily among duplicate rows. Rows without words are always retained.
    """
    grouped = _assign_duplicate_groups(documents, likeness).filter(
        col("kept") & (col("n_shingles") > 0)
    )
    canonical_keys = (
        grouped.groupBy("leader")
        .agg(F.min("document").alias("document"))
        .drop("leader")
    )
    keyed = documents.select(pack_row(documents), document_key().alias("document"))
    has_words = coalesce(col("row.text").rlike(WORD_PATTERN), lit(False))
    deduplicated = (
        keyed.filter(has_words)
        .dropDuplicates(["document"])
        .join(canonical_keys, "document")
    )
    return unpack_row(deduplicated.unionByName(keyed.filter(~has_words)), {})


def _assign_duplicate_groups(
    documents: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    texts = documents.select(
        document_key().alias("document"), col("text").cast("string")
    )
    signature = apply_text_udf(
        texts,
        likeness.sign,
        "struct<n_shingles: bigint, set_id: binary, bands: array<bigint>, sketch: binary>",
    )
    signatures = texts.select("document", signature.alias("signed")).select(
        "document", "signed.*"
    )
    with staged(signatures) as staged_signatures, staged(
        coalesce_narrow_table(_deduplicate_sets(staged_signatures))
    ) as sets:
        nodes = sets.select("node", "set_id", "first_id")
        linked = nodes.join(_link_sets(sets, texts, likeness), "node", "left")
        components = stage(
            coalesce_narrow_table(
                linked.withColumn("leader", coalesce("leader", "node"))
            )
        )
        min_ids = stage(
            coalesce_narrow_table(
                components.groupBy("leader").agg(F.min("first_id").alias("smallest_id"))
            )
        )
        component_id = coalesce("smallest_id", "document.doc_id")
        assignments = staged_signatures.join(
            components.join(min_ids, "leader"), "set_id", "left"
        ).select(
            "document",
            "n_shingles",
            "leader",
            component_id.alias("component_id"),
            equal_null(component_id, col("document.doc_id")).alias("kept"),
        )
        return stage(coalesce_narrow_table(assignments))


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one ``node`` per non-empty set, with a representative document and the smallest ID."""
    by_set = signatures.filter(col("n_shingles") > 0).groupBy("set_id")
    first_values = (first(name).alias(name) for name in ("document", "bands", "sketch"))
    merged = by_set.agg(F.min("document.doc_id").alias("first_id"), *first_values)
    return merged.withColumn("node", monotonically_increasing_id())


def _link_sets(
    sets: DataFrame, texts: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    min_tile_share = lit(1 / likeness.tile_documents)
    band_members = sets.select(
        "node", explode("bands").alias("group"), min_tile_share.alias("share")
    )
    clusters = find_candidate_clusters(
        band_members, sets.select("node", "sketch"), likeness.test_sketches
    )

    clustered = clusters.join(sets.select("node", "document", "sketch"), "node")
    with staged(
        clustered.join(texts, "document").dropDuplicates(["node"])
    ) as candidates:
        tile_share = greatest(
            octet_length("text") / likeness.tile_bytes, min_tile_share
        )
        members = candidates.select(
            "node", col("leader").alias("group"), tile_share.alias("share")
        )
        nodes = candidates.select("node", "sketch", "text")
        tile_filter = partial(
            _filter_candidate_tiles, candidates.select("node", "text"), likeness
        )
        return find_connected_components(
            members, nodes, likeness.test_sets, tile_filter
        )


def _filter_candidate_tiles(
    texts: DataFrame, likeness: SimilaritySettings, tiled: DataFrame
) -> DataFrame:
    shingles = apply_text_udf(texts, likeness.shingle_lists, "array<bigint>").alias(
        "shingles"
    )
    sets = tiled.join(texts, "node").select(
        "group", "node", "tile", "leader", "in_core", shingles
    )
    return find_candidate_tiles(sets, likeness.threshold)
