"""Parallel reads of large text files whose record boundaries depend on all preceding content.

The file is read once and staged as blocks. Each block is summarised by its effect on the parser
state, such as being inside quotes, and a running sum over one small row per block gives each
block's initial state. Only the tail of a record that spans blocks is then moved, to the block in
which that record starts.
"""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    isnotnull,
    isnull,
    last,
    lead,
    length,
    lit,
    replace,
    row_number,
    sort_array,
    struct,
    substring,
    url_decode,
    when,
)

from aftergale.operators.joins import lookup_join, get_conf_bytes
from aftergale.storage.scratch import stage

# A block is a run of consecutive text segments within one of a file's input splits.
BLOCK_KEYS = ("file_name", "split", "run")


def is_large_file(spark: SparkSession) -> Column:
    """Return a filter for files larger than one input partition. Other files are never opened."""
    return col("_metadata.file_size") > get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )


def read_blocks(segments: DataFrame, separator: str) -> DataFrame:
    """Concatenate text segments that Spark split on ``separator`` into blocks, without a shuffle.

    Together, a file's blocks contain all of its bytes, and each block's ``content`` ends with the
    separator. Partition columns are preserved.
    """
    with_metadata = segments.select(
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("split"),
        *segments.drop("value").columns,
        col("value").cast("binary"),
    )

    def concat_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_ids = count()
        for batch in batches:
            run_ends = (
                pc.run_end_encode(batch[key]).run_ends for key in ("file_name", "split")
            )
            for start, stop in pairwise([0, *np.union1d(*run_ends)]):
                content = separator.encode().join(
                    [*batch["value"][start:stop].to_pylist(), b""]
                )
                metadata = batch.drop_columns("value").slice(start, 1)
                yield metadata.append_column("run", [next(run_ids)]).append_column(
                    "content", [content]
                )

    schema = (
        with_metadata.drop("value").schema.add("run", "long").add("content", "binary")
    )
    return with_metadata.mapInArrow(concat_segments, schema)


def file_order_window() -> WindowSpec:
    """Return a window over each file's blocks in order. Use it only on rows without ``content``."""
    return Window.partitionBy("file_name").orderBy("split", "run")


def preceding_blocks_window() -> WindowSpec:
    """Return a window over the blocks that precede the current block in the same file."""
    return file_order_window().rowsBetween(Window.unboundedPreceding, -1)


def sum_preceding_blocks(value: Column) -> Column:
    """Sum ``value`` over ``preceding_blocks_window``, defaulting to 0."""
    return coalesce(F.sum(value).over(preceding_blocks_window()), lit(0))


def align_to_record_boundaries(
    blocks: DataFrame, states: DataFrame, first_record_offset: Column
) -> DataFrame:
    """Realign blocks so that each block's ``content`` holds the complete records that start in it.

    ``first_record_offset`` is evaluated on blocks joined to their ``states``. It is the byte offset
    of a block's first record, or null if no record starts there, in which case the block is merged
    into an earlier one. The result keeps the state columns and adds ``is_first`` and ``is_last``
    flags for the first and last block of each file.
    """
    is_first = row_number().over(file_order_window()) == 1
    with_states = lookup_join(
        blocks, stage(states.withColumn("is_first", is_first)), BLOCK_KEYS
    )
    with_offsets = with_states.withColumn(
        "cut", when(col("is_first"), 0).otherwise(first_record_offset)
    )
    head = coalesce(substring("content", lit(1), col("cut")), "content").alias("head")
    state = struct(*states.drop("file_name").columns, "is_first", "cut")
    heads = with_offsets.select(
        *BLOCK_KEYS, head, when(isnotnull("cut"), state).alias("owner")
    )

    # Assign each block's head (its leading partial record) to the previous owner (a block in which
    # a record starts). Owners also emit an empty entry so they are kept even if assigned no head.
    previous_owner_entry = struct(col("earlier").alias("owner"), "head")
    placeholder_entry = struct("owner", lit(b"").alias("head"))
    sorted_heads = sort_array(collect_list(struct("split", "run", "head")))["head"]
    record_tail = aggregate(
        sorted_heads, lit(b""), lambda acc, fragment: concat(acc, fragment)
    )
    owners = (
        heads.withColumn(
            "earlier", last("owner", ignorenulls=True).over(preceding_blocks_window())
        )
        .select(*BLOCK_KEYS, inline(array(previous_owner_entry, placeholder_entry)))
        .filter(isnotnull("owner"))
        .groupBy("file_name", "owner")
        .agg(record_tail.alias("rest"))
        .select("file_name", "owner.*", "rest")
        .withColumn("is_last", isnull(lead("run").over(file_order_window())))
    )
    content_after_head = substring("content", col("cut") + 1, length("content"))
    owner_blocks = lookup_join(blocks, stage(owners), BLOCK_KEYS).filter(
        isnotnull("cut")
    )
    return owner_blocks.withColumn("content", concat(content_after_head, "rest")).drop(
        "cut", "rest"
    )
