"""Pack each unit's monthly rows for batched processing in NumPy."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, collect_list

# Maximum number of units a task processes at once, to bound memory usage.
UNITS_PER_BLOCK = 500

_BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def pack_unit_rows(columns: Sequence[Column]) -> Column:
    """Aggregate a unit's rows into a matrix of doubles. A unit has at most one row per month."""
    return collect_list(array(*(column.cast("double") for column in columns)))


def split_into_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch of packed units into blocks of at most ``UNITS_PER_BLOCK``."""
    for start in range(0, batch.num_rows, UNITS_PER_BLOCK):
        yield batch.slice(start, UNITS_PER_BLOCK)


@contextmanager
def sent_in_blocks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size at one block of packed units.

    The default size assumes narrow rows, so a batch would hold millions of monthly records.
    """
    original_batch_size = spark.conf.get(_BATCH_ROWS_SETTING)
    if not 0 < int(original_batch_size) <= UNITS_PER_BLOCK:
        spark.conf.set(_BATCH_ROWS_SETTING, UNITS_PER_BLOCK)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS_SETTING, original_batch_size)


@dataclass(frozen=True)
class UnitRows:
    """Stacked rows of several units, with each row's unit index and each unit's start offset."""

    values: np.ndarray
    unit: np.ndarray
    starts: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.ListArray) -> "UnitRows":
        """Unpack the output of ``pack_unit_rows`` for a block of units."""
        sizes = packed.value_lengths().to_numpy()
        values = packed.flatten().flatten().to_numpy().reshape(sizes.sum(), -1)
        return cls(
            values, np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        )

    def sums(self, row_values: np.ndarray) -> np.ndarray:
        """Sum ``row_values`` by unit."""
        return np.add.reduceat(row_values, self.starts)

    def log_sums(self, log_values: np.ndarray) -> np.ndarray:
        """Compute the log-sum-exp of ``log_values`` by unit, avoiding overflow."""
        unit_max = np.maximum.reduceat(log_values, self.starts)
        return unit_max + np.log(self.sums(np.exp(log_values - unit_max[self.unit])))
