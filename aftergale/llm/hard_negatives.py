"""Hard negative mining for contrastive training on labelled embeddings.

A hard negative has a different label from its anchor but scores almost as high as a positive. A
negative that scores higher is more likely mislabelled than hard, so negatives are selected from a
score band just below each positive's score.

Vectors are quantised to integers, which makes scores and ties exact, and stored with their segment
summaries. Each tile (an anchor block paired with a row block) is searched in its own task, where
the summaries prune pairs before scoring. Blocks are hash-partitioned by id, so frequent labels and
duplicate vectors cause no skew, and no vectors are broadcast. The search for positives also hashes
labels into pools, which avoids most comparisons across labels.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from aftergale.errors import InputError
from aftergale.functions.columns import explode_range
from aftergale.llm import arrays
from aftergale.llm.band_search import Block, Hits, top_k_in_bands
from aftergale.llm.segment_summaries import unpack_levels, summarise_segments
from aftergale.operators.joins import lookup_join
from aftergale.operators.tables import repartition_for_fanout
from aftergale.storage.scratch import stage

# Exclusive limit on squared norms. A pair's score never exceeds its larger squared norm.
SCORE_LIMIT = 1 << 62

_INDEX_SCHEMA = """vec_id bigint, label string, is_anchor boolean, length int,
    squared_norm double, vector binary, summary binary"""
_HITS_SCHEMA = pa.schema(dict.fromkeys(Hits._fields, pa.int64()))
_POOL_KEY = ("length", "pool")
_TILE_KEY = (*_POOL_KEY, "anchor_block", "row_block")


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining. The last two affect performance, never the result."""

    positives: int = 5
    negatives: int = 5
    # Inclusive bounds on a negative's score, as a percentage of the positive's score.
    lowest_percent: int = 80
    highest_percent: int = 100
    # Quantisation scale: a component x becomes floor(scale * x).
    scale: float = 256
    # Number of components per segment at each refinement level.
    segment_widths: tuple[int, ...] = (32, 8, 2)
    # Approximate number of vector components per anchor block or row block.
    block_components: int = 1 << 20


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, rules: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return the highest-scoring negatives in the score band of each anchor-positive pair.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``, and ``is_anchor`` is a predicate on
    its rows. An anchor's positives are the highest-scoring other rows with the same label. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``, identical to a brute-force search. Ties go to the smaller id.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the smallest label and vector. Vectors may have any length and are
    only compared with those of the same length. Pairs with an empty band produce no rows, other
    columns are dropped, and empty input gives an empty result. Raises ``InputError`` if a score
    could overflow.
    """
    index = _VectorIndex(embeddings, is_anchor, rules)
    unbounded_anchors = index.anchors.withColumns(
        {"floors": lit([-SCORE_LIMIT]), "ceilings": lit([SCORE_LIMIT])}
    )
    positive_hits = index.search(unbounded_anchors, same_label=True, k=rules.positives)
    sorted_hits = sort_array(collect_list(struct("rank", "vec_id", "score")))
    positives = stage(
        positive_hits.groupBy("anchor_id").agg(sorted_hits.alias("positives"))
    )

    bands = positives.select(
        col("anchor_id").alias("vec_id"), *_score_band_bounds(rules)
    )
    negatives = index.search(
        index.anchors.join(bands, "vec_id"), False, rules.negatives
    )
    positive = get("positives", col("band").cast("int"))
    return negatives.join(positives, "anchor_id").select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        col("score").alias("negative_score"),
    )


def _score_band_bounds(rules: MiningSettings) -> tuple[Column, Column]:
    """Return the band ``floors`` and ``ceilings`` for the scores in ``positives``."""
    scores = col("positives.score").cast("array<decimal(20, 0)>")
    floors = transform(scores, lambda score: ceil(score * rules.lowest_percent / 100))
    ceilings = transform(
        scores, lambda score: floor(score * rules.highest_percent / 100)
    )
    return (
        floors.cast("array<bigint>").alias("floors"),
        ceilings.cast("array<bigint>").alias("ceilings"),
    )


class _VectorIndex:
    """A staged index of the quantised vectors and segment summaries of all valid rows."""

    def __init__(self, embeddings: DataFrame, is_anchor: Column, rules: MiningSettings):
        valid_df = _get_valid_embeddings(embeddings, is_anchor)
        self.rows = stage(
            valid_df.mapInArrow(partial(_summarise_batches, rules=rules), _INDEX_SCHEMA)
        )
        self.anchors = self.rows.filter("is_anchor")
        self._rules = rules
        max_squared_norm, total_size = self.rows.agg(
            F.max("squared_norm"), F.sum(_row_size())
        ).first()
        if (max_squared_norm or 0) >= SCORE_LIMIT:
            raise InputError(
                f"scores at scale {rules.scale} don't fit 64 bits; choose a lower one"
            )
        self._label_pools = math.ceil((total_size or 1) / rules.block_components)

    def tiled(
        self, anchors: DataFrame, same_label: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return the anchors and the indexed rows, each replicated to every tile that needs it."""
        pool = pmod(xxhash64("label"), self._label_pools if same_label else 1)

        def count_blocks(size: Column) -> Column:
            return ceil(F.sum(size) / self._rules.block_components)

        pools = self.rows.groupBy("length", pool.alias("pool")).agg(
            count("*").alias("row_count"),
            count_blocks(_row_size()).alias("row_blocks"),
            count_blocks(when(col("is_anchor"), _row_size())).alias("anchor_blocks"),
        )
        pools = stage(pools)

        def assign_tiles(
            df: DataFrame, block_col: str, other_block_col: str
        ) -> DataFrame:
            # A pool without anchors has a null anchor block count, so its rows are dropped.
            return (
                lookup_join(
                    df.withColumn("pool", pool),
                    pools,
                    _POOL_KEY,
                    lambda: pools,
                    unique=True,
                )
                .withColumn(block_col, pmod(xxhash64("vec_id"), f"{block_col}s"))
                .withColumn(
                    other_block_col, explode_range(0, col(f"{other_block_col}s") - 1)
                )
                .select(*df.columns, "pool", block_col, other_block_col)
            )

        tiled_anchors = assign_tiles(anchors, "anchor_block", "row_block")
        return tiled_anchors, assign_tiles(self.rows, "row_block", "anchor_block")

    def search(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top ``k`` rows, with their ``rank``, in each score band of each anchor."""
        # Both sides derive from one table, so re-alias the columns to avoid self-join ambiguity.
        left, right = (
            repartition_for_fanout(df.toDF(*df.columns), *_TILE_KEY).groupBy(*_TILE_KEY)
            for df in self.tiled(anchors, same_label)
        )
        widths = self._rules.segment_widths

        def search_tile(anchors: pa.Table, rows: pa.Table) -> pa.Table:
            return _search_tile(anchors, rows, widths, same_label, k)

        schema = ", ".join(f"{name} bigint" for name in _HITS_SCHEMA.names)
        hits = left.cogroup(right).applyInArrow(search_tile, schema)
        rank_window = Window.partitionBy("anchor_id", "band").orderBy(
            desc("score"), "vec_id"
        )
        return hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )


def _row_size() -> Column:
    """Return a row's contribution to the block size, which is nonzero even for an empty vector."""
    return col("length") + 1


def _get_valid_embeddings(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    typed_df = embeddings.select(
        col("vec_id").cast("bigint"),
        col("label").cast("string"),
        col("embedding").cast("array<double>"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    finite_df = typed_df.dropna().filter(
        forall("embedding", lambda x: F.abs(x) < math.inf)
    )
    deduplicated_df = finite_df.groupBy("vec_id").agg(
        F.min(struct("label", "embedding")).alias("row"),
        bool_or("is_anchor").alias("is_anchor"),
    )
    length = F.size("row.embedding").alias("length")
    return deduplicated_df.select(
        "vec_id", "row.label", "is_anchor", length, "row.embedding"
    )


def _summarise_batches(
    batches: Iterator[pa.RecordBatch], rules: MiningSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for length in pc.unique(batch["length"]).to_pylist():
            rows = batch.filter(pc.equal(batch["length"], length))
            embeddings = (
                rows["embedding"].flatten().to_numpy().reshape(len(rows), length)
            )
            # Clipping only affects vectors that fail the norm check anyway.
            clip_limit = SCORE_LIMIT / rules.scale
            vectors = np.floor(embeddings.clip(-clip_limit, clip_limit) * rules.scale)
            index_columns = {
                "squared_norm": np.vecdot(vectors, vectors),
                "vector": _serialise_matrix(vectors.astype(np.int64).astype(np.int32)),
                "summary": _serialise_matrix(
                    summarise_segments(vectors, rules.segment_widths)
                ),
            }
            metadata = rows.drop_columns("embedding")
            yield pa.record_batch(
                dict(zip(metadata.column_names, metadata.columns)) | index_columns
            )


def _serialise_matrix(matrix: np.ndarray) -> pa.Array:
    return arrays.to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _deserialise_matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    values = arrays.get_bytes_and_offsets(column.combine_chunks())[0].view(dtype)
    return values.reshape(len(column), len(values) // len(column))


def _search_tile(
    anchors: pa.Table, rows: pa.Table, widths: tuple[int, ...], same_label: bool, k: int
) -> pa.Table:
    if not (len(anchors) and len(rows)):
        return _HITS_SCHEMA.empty_table()
    anchors, rows = anchors.sort_by("vec_id"), rows.sort_by("vec_id")

    def to_block(table: pa.Table) -> Block:
        labels = pc.index_in(table["label"], pc.unique(anchors["label"])).fill_null(-1)
        vectors = _deserialise_matrix(table["vector"], np.int32).astype(np.int64)
        levels = unpack_levels(
            _deserialise_matrix(table["summary"], np.float32), vectors.shape[1], widths
        )
        return Block(
            table["vec_id"].to_numpy(), labels.to_numpy(), vectors, list(levels)
        )

    def pad_bounds(column_name: str, fill_value: int) -> np.ndarray:
        counts = pc.list_value_length(anchors[column_name]).to_numpy()
        bounds = np.full((len(anchors), counts.max()), fill_value)
        bounds[np.arange(counts.max()) < counts[:, None]] = pc.list_flatten(
            anchors[column_name]
        )
        return bounds

    bands = pad_bounds("floors", SCORE_LIMIT), pad_bounds("ceilings", -SCORE_LIMIT)
    hit_batches = top_k_in_bands(
        to_block(anchors), *bands, to_block(rows), same_label, k
    )
    return pa.concat_tables(
        pa.table(hits._asdict(), _HITS_SCHEMA) for hits in hit_batches
    )
