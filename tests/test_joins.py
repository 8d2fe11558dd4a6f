"""Tests that all join strategies return the same rows and spread hot keys across tasks."""

from functools import partial

import pytest
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    floor,
    lit,
    raise_error,
    repeat,
    spark_partition_id,
    when,
)

from aftergale.operators.joins import (
    PIECES_PER_PARTITION,
    get_broadcast_threshold,
    find_hot_keys,
    join_on_keys,
    lookup_join,
    measure_size_bytes,
    salted_join,
)
from tests.support.compare import assert_rows
from tests.support.sessions import LARGE_DATA_SETTINGS, get_physical_plan, settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def with_row_count(df):
    return df.withColumn("row_count", lit(1))


@pytest.mark.parametrize(
    "join", [join_on_keys, lookup_join, salted_join, partial(salted_join, unique=True)]
)
def test_null_keys_match_and_duplicate_keys_fan_out(table, join):
    records = table(
        "id int, key string", (1, "a"), (2, None), (3, "z"), (4, ""), (1, "a")
    )
    lookup = table(
        "key string, value int", ("a", 10), ("a", 11), (None, 12), ("unused", 13)
    )
    fanout_rows = [(1, "a", 10), (1, "a", 11)] * 2
    expected = [*fanout_rows, (2, None, 12), (3, "z", None), (4, "", None)]
    assert_rows(join(records, lookup, ["key"]), expected)


def test_full_outer_join_coalesces_keys(table):
    left = table("key string, a int", ("l", 1))
    right = table("key string, b int", ("r", 2))
    assert_rows(
        join_on_keys(left, right, ["key"], "full"), [("l", 1, None), ("r", None, 2)]
    )


@pytest.mark.parametrize("hot_key", [7, None])
@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "copies"]
)
def test_hot_key_is_spread_across_partitions(spark, hot_key, columns):
    key = when(col("id") < 30_000, lit(hot_key)).otherwise(col("id"))
    records = (
        spark.range(60_000, numPartitions=60).withColumn("key", key).select(*columns)
    )
    lookup = spark.range(60_000).select(
        col("id").alias("key"), col("id").alias("value")
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        joined = lookup_join(records, lookup, ["key"])
        partition_sizes = [
            row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 4


def test_salting_is_deterministic_when_retry_reorders_rows(spark):
    records = spark.range(100, numPartitions=4).withColumn("key", lit(0))
    sorted_dfs = (
        records.sortWithinPartitions(order) for order in (asc("id"), desc("id"))
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_dfs = [
            salted_join(df, spark.range(1).toDF("key"), ["key"]) for df in sorted_dfs
        ]
        assert_rows(*(df.select("id", spark_partition_id()) for df in joined_dfs))


def test_hot_key_count_is_bounded_at_any_cardinality(spark):
    num_buckets = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) * PIECES_PER_PARTITION
    )
    for key_count, expected in [
        (num_buckets - 1, num_buckets - 1),
        (num_buckets, 0),
        (10 * num_buckets, 0),
    ]:
        records = spark.range(100 * key_count).select(
            floor(col("id") / 100).alias("key")
        )
        assert (
            find_hot_keys(with_row_count(records), records.distinct(), ["key"]).count()
            == expected
        )


def test_hot_keys_are_detected_by_join_output_size(spark):
    def make_keys(num_rows, rows_per_key):
        return spark.range(num_rows).select(
            floor(col("id") / rows_per_key).alias("key")
        )

    assert_rows(
        find_hot_keys(
            with_row_count(make_keys(5000, 10)), make_keys(500, 500), ["key"]
        ),
        [(0, 10)],
    )


def test_hot_key_detection_does_not_scan_unique_lookup(spark):
    records = spark.range(10).toDF("key")
    failing_lookup = spark.range(1).select(
        raise_error("was read").cast("bigint").alias("key")
    )
    salted_join(records, failing_lookup, ["key"], unique=True)
    with pytest.raises(Exception, match="was read"):
        salted_join(records, failing_lookup, ["key"])


def test_lookup_is_broadcast_only_within_threshold(spark):
    records = spark.range(100_000).withColumnRenamed("id", "key")
    lookup = spark.range(100).select(
        col("id").alias("key"), repeat("id", 500).alias("text")
    )
    size = measure_size_bytes(lookup)
    assert size > 95_000
    for threshold, expect_salted in [(size, False), (size - 1, True)]:
        with settings(spark, {BROADCAST_THRESHOLD_KEY: str(threshold)}):
            assert (
                "_salt" in get_physical_plan(lookup_join(records, lookup, ["key"]))
            ) == expect_salted


@pytest.mark.parametrize(
    ("text", "size"), [("-1", -1), ("512b", 512), ("10MB", 10 << 20)]
)
def test_broadcast_threshold_parses_size_units(spark, text, size):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: text}):
        assert get_broadcast_threshold(spark) == size
