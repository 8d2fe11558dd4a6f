"""Helpers for writing Parquet outputs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from aftergale.storage.publishing import get_parent_path, releasing


def create_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder with no concurrent readers, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_tables_atomically(tables: Mapping[str, DataFrame]) -> None:
    """Overwrite multiple tables on the same file system as an all-or-nothing operation."""
    if not tables:
        return
    first_path, first_df = next(iter(tables.items()))
    with releasing(
        first_df.sparkSession, get_parent_path(first_df.sparkSession, first_path)
    ) as release:
        for path, df in tables.items():
            df.write.parquet(release.draft(path))
