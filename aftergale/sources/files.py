"""Load raw files as DataFrames with one row per file, the input format for all decoders."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    col,
    concat,
    desc,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from aftergale.errors import InputError

Paths = str | Sequence[str]
# Writes a DataFrame to storage and returns a DataFrame that reads it back.
Materialiser = Callable[[DataFrame], DataFrame]

# Discriminator column that separates decoded "records" from per-file "statuses".
KIND = "kind"


class DecodedFiles(NamedTuple):
    """The ``records`` from readable files and the ``statuses`` of all files, with any error in ``problem``."""

    records: DataFrame
    statuses: DataFrame

    @classmethod
    def split(
        cls, decoded_df: DataFrame, is_record: Column, materialise: Materialiser
    ) -> "DecodedFiles":
        """Materialise ``decoded_df`` once, then split the stored rows into records and statuses."""
        materialised_df = materialise(
            decoded_df.withColumn(
                KIND, when(is_record, "records").otherwise("statuses")
            )
        )
        return cls(
            *(
                materialised_df.filter(col(KIND) == kind).drop(KIND)
                for kind in cls._fields
            )
        )


def get_rejected_files(statuses_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``problem`` of each unreadable file."""
    return statuses_df.filter(isnotnull("problem")).select("file_name", "problem")


def require_readable(statuses_df: DataFrame, source: str) -> None:
    """Raise ``InputError`` if a source has files but none of them is readable."""
    sample_error = F.min(concat("file_name", lit(": "), "problem"))
    all_rejected, reason = statuses_df.agg(
        bool_and(isnotnull("problem")), sample_error
    ).first()
    if all_rejected:
        raise InputError(f"none of the {source} files can be read ({reason})")


def _list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    try:
        return reader.load(paths if isinstance(paths, str) else list(paths))
    except AnalysisException as error:
        raise InputError(f"no files at {paths}") from error


def read_files(
    spark: SparkSession, paths: Paths, predicate: Column | None = None
) -> DataFrame:
    """Read ``file_name`` and ``content`` from directories or globs, optionally filtered by ``predicate``.

    Files are distributed across tasks but never split, so each must be under 2 GB.
    """
    files_df = _list_files(spark, paths)
    filtered_df = files_df if predicate is None else files_df.filter(predicate)
    return filtered_df.select(col("path").alias("file_name"), "content")


def get_latest_files(spark: SparkSession, paths: Paths, count: int) -> list[str]:
    """Return the paths of the ``count`` most recently modified files."""
    latest_df = (
        _list_files(spark, paths).orderBy(desc("modificationTime"), "path").limit(count)
    )
    return [row.path for row in latest_df.select("path").collect()]


def fingerprint_files(spark: SparkSession, paths: Paths) -> str:
    """Return a hash that changes when a file is added, removed or rewritten. Only metadata is read."""
    fingerprint = bit_xor(xxhash64("path", "length", "modificationTime"))
    return str(_list_files(spark, paths).agg(fingerprint).first()[0])
