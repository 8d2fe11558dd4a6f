"""A partitioned Parquet table with atomic commits for incremental jobs.

Overwriting partitions in place would expose partial merges to readers and lose rows if the job
failed midway. Instead, each commit writes its partitions to a new folder, then publishes a small
manifest listing the current folder of every partition and the changes applied so far. A table
supports one writer at a time.

Data is partitioned by year and by a hash bucket of the unit, so updating either the latest month of
all units or the full history of one unit leaves most partitions untouched.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from aftergale.errors import InputError
from aftergale.operators.joins import join_on_keys
from aftergale.operators.sizing import estimate_partition_count
from aftergale.operators.tables import (
    literal_table,
    get_shuffle_partitions,
    union_by_name,
)
from aftergale.storage import filesystem
from aftergale.storage.filesystem import ManagedFolder

# Session shuffle partitions per hash bucket. The bucket count is fixed when a table is created.
PARTITIONS_PER_BUCKET = 32
FEWEST_BUCKETS = 2

_PARTITION = "partition"


def year_partition(year: str = "year") -> Column:
    """Partition by year, mapping invalid years to 0 so dirty data can't add many partitions."""
    return when(col(year).between(1800, 2200), col(year)).otherwise(0)


class Change(NamedTuple):
    """The idempotency key of a commit: a delivery, or a stream and its batch ID."""

    source: str
    number: int = 0
    # Source-specific ingestion progress, committed together with the change.
    receipts: Sequence[dict] = ()


@dataclass
class _Manifest:
    version: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    buckets: int = 1
    definition: dict[str, str] = field(default_factory=dict)
    receipts: dict[str, Sequence[dict]] = field(default_factory=dict)


class VersionedTable:
    """A table at ``path``, partitioned by ``year`` and optionally by a hash of the ``unit`` column.

    ``definition`` identifies the inputs and settings used to derive the rows and is stored in the
    manifest. Opening a table built with a different definition raises ``InputError``, since merging
    into it would mix incompatible data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        unit: str | None = None,
        year: Column | None = None,
        definition: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._own_folders: list[ManagedFolder] = []
        self._newest = _Manifest()
        self._definition = dict(definition or {})

        manifest = self._manifest()
        changed = sorted(
            key for key, _ in self._definition.items() - manifest.definition.items()
        )
        if manifest.version and changed:
            raise InputError(
                f"{path} was built with other {', '.join(changed)}; use a new folder"
            )
        num_buckets = max(
            FEWEST_BUCKETS, get_shuffle_partitions(spark) // PARTITIONS_PER_BUCKET
        )
        self._buckets = (
            num_buckets if unit and not manifest.version else manifest.buckets
        )
        bucket = pmod(xxhash64(unit), self._buckets) if unit else 0
        self._partition = (
            year_partition() if year is None else year
        ) * self._buckets + bucket

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the latest committed version, optionally restricted to ``partitions``."""
        paths = [
            f"{self.path}/{folder}/{_PARTITION}={partition}"
            for partition, folder in self._manifest().folders.items()
            if partitions is None or int(partition) in partitions
        ]
        if not paths:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def partitions(self) -> set[int]:
        """Return the IDs of all non-empty partitions."""
        return {int(partition) for partition in self._manifest().folders}

    def partitions_touched_by(self, rows: DataFrame) -> set[int]:
        """Return the existing partitions that ``rows`` map to."""
        return self.partitions() & self._partitions_of(rows)

    def histories_of(self, rows: DataFrame, onwards: bool = False) -> set[int]:
        """Return the existing partitions, across all years, of the buckets that ``rows`` map to.

        With ``onwards``, skip years before each bucket's earliest year in ``rows``.
        """
        latest_first = sorted(self._partitions_of(rows), reverse=True)
        earliest_by_bucket = {
            partition % self._buckets: partition for partition in latest_first
        }
        return {
            partition
            for partition in self.partitions()
            if (earliest := earliest_by_bucket.get(partition % self._buckets))
            is not None
            and (partition >= earliest or not onwards)
        }

    def has_applied(self, change: Change) -> bool:
        """Return whether ``change`` has already been committed."""
        return self._manifest().applied.get(change.source, -1) >= change.number

    def last_change(self, source: str) -> Change | None:
        """Return the latest committed change from ``source``, or ``None`` if there is none."""
        manifest = self._manifest()
        if source not in manifest.applied:
            return None
        return Change(
            source, manifest.applied[source], manifest.receipts.get(source, ())
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[int] = (),
        change: Change | None = None,
    ) -> None:
        """Overwrite the partitions that ``rows`` map to, and clear any others in ``partitions``."""
        partitioned = rows.withColumn(_PARTITION, self._partition).hint(
            "rebalance", _PARTITION
        )
        self._commit(partitioned, partitions, change)

    def upsert(self, rows: DataFrame, keys: Sequence[str], change: Change) -> None:
        """Upsert ``rows`` on ``keys``, which must determine the partition."""
        affected = self.partitions_touched_by(rows)
        unchanged = join_on_keys(
            self.read(affected), rows.select(*keys), keys, "left_anti"
        )
        self.replace(unchanged.unionByName(rows), affected, change)

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        aggregate: Callable[[DataFrame, Sequence[str]], DataFrame],
        change: Change,
    ) -> None:
        """Aggregate ``rows`` with the existing rows into one row per key.

        ``keys`` must determine the partition. ``aggregate`` must group by the given columns and
        retain them. Its input is range-partitioned by table partition and keys, so the aggregation
        and the write share a single shuffle.
        """
        affected = self.partitions_touched_by(rows)
        group_keys = (_PARTITION, *keys)
        combined = union_by_name(self.read(affected), rows).withColumn(
            _PARTITION, self._partition
        )
        partitioned = combined.repartitionByRange(
            estimate_partition_count(combined), *group_keys
        )
        self._commit(aggregate(partitioned, group_keys), affected, change)

    def append(self, rows: DataFrame, change: Change) -> None:
        """Add ``rows`` to an append-only table whose partitions are compacted batches.

        Partition n holds 2**n batches, and compaction works like the carry in a binary counter.
        The folder count and the rewrites per row are thus logarithmic in the number of batches.
        """
        existing = self.partitions()
        first_free = next(
            partition for partition in count() if partition not in existing
        )
        merged = rows.select(*self.schema.names).union(self.read(range(first_free)))
        partitioned = merged.hint("rebalance").withColumn(_PARTITION, lit(first_free))
        self._commit(partitioned, range(first_free), change)

    def _partitions_of(self, rows: DataFrame) -> set[int]:
        if not self.partitions():
            return set()
        return set(rows.agg(collect_set(self._partition)).first()[0])

    def _commit(
        self, df: DataFrame, to_clear: Collection[int], change: Change | None
    ) -> None:
        previous = self._manifest()
        folder = ManagedFolder(self.spark, self.path, "data")
        self._own_folders.append(folder)
        df.select(*self.schema.names, _PARTITION).write.parquet(
            folder.path, partitionBy=_PARTITION
        )
        retained = {
            key: name
            for key, name in previous.folders.items()
            if int(key) not in to_clear
        }
        written = {
            name.removeprefix(f"{_PARTITION}="): folder.name
            for name in filesystem.list_names(self.spark, folder.path)
            if name.startswith(f"{_PARTITION}=")
        }
        applied = previous.applied | ({change.source: change.number} if change else {})
        receipts = previous.receipts | (
            {change.source: change.receipts} if change else {}
        )
        current = _Manifest(
            previous.version + 1,
            retained | written,
            applied,
            self._buckets,
            self._definition,
            receipts,
        )
        filesystem.publish_text(
            self.spark,
            self._manifest_path(current.version),
            json.dumps(asdict(current)),
        )
        self._remove_own_folders_except(
            {*previous.folders.values(), *current.folders.values()}
        )

    def _remove_own_folders_except(self, in_use: Collection[str]) -> None:
        """Delete superseded data written by this instance; the previous version stays readable."""
        for folder in [
            folder for folder in self._own_folders if folder.name not in in_use
        ]:
            folder.remove()
            self._own_folders.remove(folder)

    def _manifest(self) -> _Manifest:
        """Return the latest manifest. Versions are consecutive, so one folder listing is enough."""
        version = self._newest.version
        if not version:
            names = filesystem.list_names(self.spark, f"{self.path}/_versions")
            versions = [
                name.removesuffix(".json") for name in names if name.endswith(".json")
            ]
            version = max(map(int, versions), default=0)
        while filesystem.exists(self.spark, self._manifest_path(version + 1)):
            version += 1
        if version != self._newest.version:
            text = filesystem.read_text(self.spark, self._manifest_path(version))
            self._newest = _Manifest(**json.loads(text))
        return self._newest

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"
