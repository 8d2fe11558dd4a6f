"""Estimate partition counts from input file sizes without triggering a Spark job."""

from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame

from aftergale.operators.tables import get_shuffle_partitions
from aftergale.storage import filesystem

# This much compressed input is around a million records, or 150 MB in a sort or an aggregation.
SOURCE_BYTES_PER_TASK = 4 * 1024**2

# Spark's default bypass-merge threshold. With more partitions, shuffle writes buffer and spill.
_UNBUFFERED_PARTITIONS = 200
# Above this many files, the total size is extrapolated from an evenly spaced sample.
_SIZED_FILES = 64
# Approximate size ratio of plain CSV to the same records in a compressed file.
_TEXT_RATIO = 20


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the compressed size of a DataFrame's input files, or return 0 if there are none."""
    files = sorted(df.inputFiles())
    if not files:
        return 0
    sample_sizes = [
        (filesystem.total_bytes(df.sparkSession, unquote(file)) or 0)
        / (_TEXT_RATIO if file.endswith(".csv") else 1)
        for file in files[:: ceil(len(files) / _SIZED_FILES)]
    ]
    return ceil(sum(sample_sizes) * len(files) / len(sample_sizes))


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count from input size, capped at max(200, session shuffle partitions)."""
    spark = df.sparkSession
    source_bytes = estimate_source_bytes(df)
    shuffle_partitions = get_shuffle_partitions(spark)
    min_partitions = (
        min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        if source_bytes
        else shuffle_partitions
    )
    max_partitions = max(shuffle_partitions, _UNBUFFERED_PARTITIONS)
    return max(
        min_partitions, min(ceil(source_bytes / SOURCE_BYTES_PER_TASK), max_partitions)
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``estimate_partition_count`` partitions.

    Use before a step that retains most of its rows. Map-side aggregation would fill task memory
    without reducing the data, and adaptive query execution, which sizes partitions by compressed
    bytes, would then coalesce millions of rows into one task.
    """
    return df.repartition(estimate_partition_count(df), *keys)
