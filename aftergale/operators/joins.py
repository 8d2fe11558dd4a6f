"""Null-safe equi-joins in which duplicate keys multiply rows.

Lookups grow with the records they describe, so their size is checked before broadcasting. One unit
may hold a large share of all records, so shuffle joins have to salt their hot keys.
"""

import operator
import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    try_divide,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from aftergale.functions.columns import explode_range, exact_column
from aftergale.operators.sizing import estimate_partition_count
from aftergale.operators.tables import get_shuffle_partitions, union_by_name
from aftergale.storage.scratch import stage

# A hot key is split into salt buckets of about a quarter of an average shuffle partition.
PIECES_PER_PARTITION = 4
# Maximum lookup partition size for a shuffle hash join, because the hash table can't spill.
HASHED_SHARE_BYTES = 48 * 1024**2

# Returns the ``row_count`` of records for each join key. It is called only if the records must be
# shuffled, and it affects only partitioning, never the join result.
KeyCountsProvider = Callable[[], DataFrame]

_WORD_BYTES = 8
_PIECES = "_pieces"
_SALT = "_salt"


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join on shared key columns, which appear once, in their left-side positions.

    Spark chooses the strategy and splits oversized partitions. That is enough for unit-level or
    aggregated tables; use ``lookup_join`` for raw records.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (equal_null(key, right_key) for key, right_key in right_keys.items()),
    )
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def lookup_join(
    records: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    loads: KeyCountsProvider | None = None,
    unique: bool = False,
) -> DataFrame:
    """Left-join a lookup to a much larger, possibly skewed table or stream.

    The lookup's size is measured first, so stage it if it is expensive to compute. If it fits the
    session's broadcast threshold the records are not shuffled; otherwise they are shuffled once,
    with their hot keys salted.
    """
    if fits_broadcast(lookup):
        return join_on_keys(records, broadcast(lookup), keys)
    return salted_join(records, lookup, keys, loads, unique)


def salted_join(
    records: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    loads: KeyCountsProvider | None = None,
    unique: bool = False,
) -> DataFrame:
    """Left-join with each hot key salted across several tasks and its lookup rows replicated.

    Without ``loads``, batch keys are counted in an extra pass and streams are not salted. A
    record's salt is derived from its input partition id, which needs none of its columns, splits
    even identical rows, and is stable across task retries.

    Set ``unique`` if the lookup has no duplicate keys, so that hot key detection can skip reading
    it. Setting it incorrectly can leave skew but never changes the result.
    """
    if loads is None and records.isStreaming:
        return join_on_keys(records, lookup, keys)
    salted_inputs = _salt_hot_keys(records, lookup, keys, loads, unique)
    return join_on_keys(*salted_inputs, [*keys, _SALT]).drop(_SALT)


def skew_aware_join(
    records: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    loads: KeyCountsProvider | None = None,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Left-join like ``lookup_join``, for many records per key, avoiding a sort where possible.

    Without ``loads``, the keys are counted and the lookup is filtered to those in use, which may
    make it small enough to broadcast. The ``split_by`` columns are hashed into the salt to also
    split a hot key within an input partition.
    """
    if records.isStreaming:
        return lookup_join(records, lookup, keys, loads)
    if fits_broadcast(lookup):
        return join_on_keys(records, broadcast(lookup), keys)
    if loads is None:
        counts = stage(records.groupBy(*keys).agg(count("*").alias("row_count")))
        filtered_lookup = stage(
            join_on_keys(lookup, counts.select(*keys), keys, "left_semi")
        )
        return skew_aware_join(records, filtered_lookup, keys, lambda: counts, split_by)
    salted_inputs = _salt_hot_keys(records, lookup, keys, loads, split_by=split_by)
    return shuffle_hash_join(*salted_inputs, [*keys, _SALT]).drop(_SALT)


def shuffle_hash_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join rows without hot keys using a shuffle hash join, with the lookup as build side.

    The lookup's size is measured first, so stage it if it is expensive to compute. Falls back to
    a sort-merge join if a lookup partition could be too large to hold in memory.
    """
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), estimate_partition_count(rows)
    )
    right_keys = {key: f"_right_{key}" for key in keys}
    # Struct equality is null-safe per field, and a single key lets both sides be pre-partitioned.
    left_struct = struct(*keys)
    right_struct = struct(*(col(right_keys[key]).alias(key) for key in keys))
    by_partition = lookup.groupBy(
        pmod(F.hash(left_struct), num_partitions).alias("partition")
    )
    (max_bytes,) = (
        by_partition.agg(F.sum(_row_bytes(lookup)).alias("size"))
        .agg(F.max("size"))
        .first()
    )
    strategy = "shuffle_hash" if (max_bytes or 0) <= HASHED_SHARE_BYTES else "merge"
    build_side = (
        lookup.withColumnsRenamed(right_keys)
        .repartition(num_partitions, right_struct)
        .hint(strategy)
    )
    joined = rows.repartition(num_partitions, left_struct).join(
        build_side, left_struct == right_struct, "left"
    )
    return joined.drop(*right_keys.values())


def _salt_hot_keys(
    records: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    loads: KeyCountsProvider | None,
    unique: bool = False,
    split_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the salted records and the lookup with each row replicated once per salt bucket."""
    counts = loads() if loads else records.select(*keys, lit(1).alias("row_count"))
    hot_keys = broadcast(
        stage(find_hot_keys(counts, lookup.limit(0) if unique else lookup, keys))
    )
    records, lookup = (join_on_keys(df, hot_keys, keys) for df in (records, lookup))
    num_buckets = coalesce(_PIECES, lit(1)).cast("int")
    partition_id = spark_partition_id()
    salt = (
        pmod(F.hash(partition_id, *split_by), num_buckets)
        if split_by
        else partition_id % num_buckets
    )
    salted_records = records.withColumn(_SALT, salt).drop(_PIECES)
    replicated_lookup = lookup.withColumn(
        _SALT, explode_range(0, num_buckets - 1)
    ).drop(_PIECES)
    return salted_records, replicated_lookup


def find_hot_keys(
    counts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose join output needs more than one salt bucket, with their bucket counts.

    The number of such keys is bounded by the total number of buckets, which depends only on the
    session's shuffle partitions, so the result can be broadcast at any data size.
    """
    num_partitions = get_shuffle_partitions(counts.sparkSession)
    combined = union_by_name(counts.select(*keys, "row_count"), lookup.select(*keys))
    record_count = F.sum("row_count")
    match_count = count_if(isnull("row_count"))
    joined_count = record_count * greatest(match_count, lit(1.0))
    key_stats = stage(
        combined.groupBy(*keys).agg(
            record_count.alias("_records"), joined_count.alias("_rows")
        )
    )
    row_fraction = try_divide("_rows", key_stats.agg(F.sum("_rows")).scalar())
    num_buckets = least(
        ceil(row_fraction * (num_partitions * PIECES_PER_PARTITION)), "_records"
    )
    return key_stats.select(*keys, num_buckets.alias(_PIECES)).filter(col(_PIECES) > 1)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's measured size is within the session's broadcast threshold.

    Spark's own estimate is unreliable: it underestimates compressed files and overestimates joins.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    return threshold > 0 and measure_size_bytes(df) <= threshold


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes; non-positive if broadcasting is disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Read a size setting such as ``10m`` from the session config and convert it to bytes."""
    setting = spark.conf.get(key)
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def measure_size_bytes(df: DataFrame) -> int:
    """Run a Spark job to measure the uncompressed size of a DataFrame's rows."""
    return df.agg(F.sum(_row_bytes(df))).first()[0] or 0


def _row_bytes(df: DataFrame) -> Column:
    size = lit(_WORD_BYTES * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        dtype = field.dataType
        if isinstance(dtype, StringType | BinaryType) or not isinstance(
            dtype, AtomicType
        ):
            size += coalesce(
                octet_length(exact_column(field.name).cast("string")), lit(0)
            )
    return size
