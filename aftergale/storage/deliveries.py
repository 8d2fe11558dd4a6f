"""Incremental detection of new records in a previously ingested delivery.

The target table stores a receipt for each delivery: its latest arrival timestamp and a checksum
that is independent of row order and file layout. If the rows up to that timestamp still match the
checksum, any later rows are new. Otherwise, previously merged rows have changed, and an incremental
merge cannot reproduce the result of a full reload.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when, xxhash64

from aftergale.errors import InputError
from aftergale.functions.columns import exact_column
from aftergale.storage.versioned import Change, VersionedTable


class NewRecords(NamedTuple):
    """The unmerged rows of each table in a delivery, and the ``change`` to commit with them."""

    tables: list[DataFrame]
    change: Change


def find_new_records(
    target: VersionedTable, name: str, *tables: DataFrame
) -> NewRecords | None:
    """Find the records of delivery ``name`` not yet merged into ``target``, in a single pass.

    Returns ``None`` if the delivery is already fully merged. Raises ``InputError`` if it has
    changed in any way other than by adding rows with a later arrival timestamp.
    """
    last = target.last_change(name)
    if last and len(last.receipts) != len(tables):
        raise InputError(f"{target.path} has no receipt for the delivery '{name}'")
    unmerged, receipts = [], []
    for df, last_receipt in zip(
        tables, last.receipts if last else [None] * len(tables)
    ):
        is_new = _arrived_after(last_receipt["until"]) if last_receipt else lit(True)
        checksum, merged_checksum, max_received_at = df.agg(
            _hash_rows(df, lit(True)),
            _hash_rows(df, ~is_new),
            F.max("received_at").cast("string"),
        ).first()
        if last_receipt and merged_checksum != last_receipt["rows"]:
            raise InputError(
                f"the delivery '{name}' has changed since it was merged into {target.path}; "
                "deliver further rows under a new name, or use a new folder"
            )
        unmerged.append(df.filter(is_new))
        receipts.append({"rows": checksum, "until": max_received_at})
    if last and receipts == last.receipts:
        return None
    return NewRecords(unmerged, Change(name, last.number + 1 if last else 0, receipts))


def _arrived_after(cutoff: str | None) -> Column:
    has_timestamp = isnotnull("received_at")
    return (
        has_timestamp
        if cutoff is None
        else has_timestamp & (col("received_at") > cutoff)
    )


def _hash_rows(df: DataFrame, condition: Column) -> Column:
    """Checksum the matching rows, including null flags because Spark's hash skips nulls."""
    columns = [exact_column(name) for name in sorted(df.columns)]
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20, 0)")
    return F.sum(when(condition, row_hash)).cast("string")
