"""Streaming table sinks with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aftergale.storage.versioned import Change, VersionedTable


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function to ``read`` its output table.

    The checkpoint is stored with the table, so a new job on the same path resumes from it.
    """

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query, triggering a micro-batch every ``interval``."""
        return self.writer.trigger(processingTime=interval).start()


def append_to_files(df: DataFrame, path: str) -> StreamJob:
    """Build a job that appends a non-aggregated stream to a Parquet folder."""
    writer = df.writeStream.format("parquet").options(
        path=f"{path}/data", checkpointLocation=f"{path}/_checkpoint"
    )
    return StreamJob(
        writer, lambda: df.sparkSession.read.schema(df.schema).parquet(f"{path}/data")
    )


def apply_updates(
    updates: DataFrame,
    table: VersionedTable,
    commit_batch: Callable[[DataFrame, Change], None],
) -> StreamJob:
    """Build a job that writes each micro-batch's updated groups to ``table`` via ``commit_batch``.

    The batch ID is recorded with the commit, so a batch replayed after a restart is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        change = Change("stream", batch_id)
        batch_df.persist()
        try:
            # Even a skipped batch must be evaluated so that Spark commits its state store.
            if batch_df.count() and not table.has_applied(change):
                commit_batch(batch_df, change)
        finally:
            batch_df.unpersist()

    writer = updates.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamJob(
        writer.option("checkpointLocation", f"{table.path}/_checkpoint"), table.read
    )


def upsert_to_table(updates: DataFrame, path: str, keys: Sequence[str]) -> StreamJob:
    """Build a job that upserts an aggregate into a table partitioned by its first key and year."""
    table = VersionedTable(updates.sparkSession, path, updates.schema, unit=keys[0])
    return apply_updates(
        updates, table, lambda rows, change: table.upsert(rows, keys, change)
    )


def aggregate_with_new_flag(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream, setting ``is_new`` only in the micro-batch where a group first appears.

    ``dropDuplicates`` would also detect new groups, but it shuffles every record of a hot key to a
    single task. Aggregating avoids this skew through map-side partial aggregation.
    """
    timestamped = df.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return timestamped.groupBy(*keys).agg(is_new.alias("is_new"), *aggregates)
