"""Helpers for document join keys and for partitioning narrow metadata tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from aftergale.operators.tables import get_shuffle_partitions

# Keys, links and sketches are much smaller than their source texts, so they need fewer partitions.
TEXT_PARTITION_RATIO = 8


def document_key() -> Column:
    """Build a document join key that distinguishes texts with a duplicate or null ``doc_id``."""
    key = struct("doc_id", xxhash64(col("text").cast("string")))
    # Match the type of a stored key so that joining to one does not trigger a second shuffle.
    return key.cast("struct<doc_id: bigint, text_hash: bigint>")


def coalesce_narrow_table(df: DataFrame) -> DataFrame:
    """Coalesce a table that has no text column to avoid writing many small files.

    The session's shuffle partition count is sized for text data. The target count is never below
    the default parallelism, so coalescing leaves no cores idle.
    """
    spark = df.sparkSession
    n_partitions = get_shuffle_partitions(spark) // TEXT_PARTITION_RATIO
    return df.coalesce(max(n_partitions, spark.sparkContext.defaultParallelism))
