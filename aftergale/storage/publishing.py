"""Safe overwrites of output folders that preserve previous versions.

Spark's overwrite mode clears the target folder before computing any rows. This module writes to a
staging folder and moves the output into place only once it is complete, so a failed job leaves the
previous version intact and a job can read the folder it overwrites. Related outputs, such as the
figures of a report, are published together as an all-or-nothing release.

Published data is never deleted. It is archived next to the output in ``_replaced/<name>/<number>``,
which Spark readers ignore, until its owner expires it. Each folder supports one writer at a time.
Moves are atomic on HDFS and local disks; object stores copy the data instead, so readers may see an
incomplete folder during a move.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from aftergale.errors import InputError
from aftergale.storage import filesystem
from aftergale.storage.filesystem import ManagedFolder

ARCHIVE_FOLDER = "_replaced"

_STAGING_NAME = "_draft"
# Write-ahead journal of a release's swaps, written after staging completes and before any move.
_SWAP_JOURNAL_FILE = "swaps.json"


class Release:
    """Outputs that are published together. ``drafts`` maps target paths to staging paths."""

    def __init__(self, folder: str):
        self._folder = folder
        self.drafts: dict[str, str] = {}

    def draft(self, path: str) -> str:
        """Register and return a new staging path whose contents will replace ``path``."""
        self.drafts[path] = f"{self._folder}/{uuid.uuid4().hex}"
        return self.drafts[path]


class _Swap(NamedTuple):
    """A move from ``incoming`` to ``path`` that archives any existing output to ``outgoing``."""

    incoming: str
    path: str
    outgoing: str | None


@contextmanager
def releasing(spark: SparkSession, folder: str) -> Iterator[Release]:
    """Stage outputs under ``folder`` and publish them all if the block succeeds.

    If a move fails, earlier moves are rolled back. If the rollback also fails (e.g. in a storage
    outage) or the application is killed between moves, ``recover_interrupted_releases`` can
    complete the release.
    """
    staging = ManagedFolder(spark, folder, _STAGING_NAME)
    release, swaps = Release(filesystem.qualify_path(spark, staging.path)), []
    try:
        yield release
        swaps = [
            _plan_publish_swap(spark, source, path)
            for path, source in release.drafts.items()
        ]
        needs_journal = len(swaps) > 1 or any(swap.outgoing for swap in swaps)
        if needs_journal:
            filesystem.publish_text(
                spark, f"{staging.path}/{_SWAP_JOURNAL_FILE}", json.dumps(swaps)
            )
        _apply_swaps(spark, swaps)
    except BaseException:
        if not any(_has_started(spark, swap) for swap in swaps):
            staging.remove()
        raise
    staging.remove()


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path whose contents replace ``path`` if the block succeeds."""
    with releasing(spark, get_parent_path(spark, path)) as release:
        yield release.draft(path)


def recover_interrupted_releases(spark: SparkSession, folder: str) -> list[str]:
    """Complete releases in ``folder`` interrupted mid-publish and return the recovered paths.

    Call this only when no job is writing to ``folder``. Partially staged releases are never
    published, and outputs that a later job has replaced are left unchanged.
    """
    recovered_paths = []
    for name in filesystem.list_names(spark, folder):
        journal_path = f"{folder}/{name}/{_SWAP_JOURNAL_FILE}"
        if name.startswith(_STAGING_NAME) and filesystem.exists(spark, journal_path):
            swaps = map(
                _Swap._make, json.loads(filesystem.read_text(spark, journal_path))
            )
            pending = [swap for swap in swaps if _is_pending(spark, swap)]
            _apply_swaps(spark, pending)
            recovered_paths += [swap.path for swap in pending]
    return recovered_paths


def list_archived_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the folders holding the archived versions of ``path``, oldest first."""
    return [
        f"{_get_archive_path(spark, path)}/{version}"
        for version in sorted(_list_version_numbers(spark, path))
    ]


def roll_back(spark: SparkSession, *paths: str) -> None:
    """Restore the latest archived version of each path as an all-or-nothing operation.

    The current outputs are archived with a ``withdrawn-`` prefix.
    """
    _apply_swaps(spark, [_plan_rollback_swap(spark, path) for path in paths])


def get_parent_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified parent folder of ``path``."""
    return _split_path(spark, path)[0]


def _plan_publish_swap(spark: SparkSession, staging_path: str, path: str) -> _Swap:
    path = filesystem.qualify_path(spark, path)
    if not filesystem.exists(spark, path):
        return _Swap(staging_path, path, None)
    next_version = max(_list_version_numbers(spark, path), default=0) + 1
    return _Swap(staging_path, path, f"{_get_archive_path(spark, path)}/{next_version}")


def _plan_rollback_swap(spark: SparkSession, path: str) -> _Swap:
    versions = list_archived_versions(spark, path)
    if not versions:
        raise InputError(f"no earlier result of {path} is kept")
    return _Swap(
        versions[-1],
        path,
        f"{_get_archive_path(spark, path)}/withdrawn-{uuid.uuid4().hex}",
    )


def _has_started(spark: SparkSession, swap: _Swap) -> bool:
    if swap.outgoing:
        return filesystem.exists(spark, swap.outgoing)
    return filesystem.exists(spark, swap.path) and not filesystem.exists(
        spark, swap.incoming
    )


def _is_pending(spark: SparkSession, swap: _Swap) -> bool:
    """Return whether a swap is unfinished and has not been superseded by a later job.

    A later job would have archived the previous output under the same version number.
    """
    target_cleared = swap.outgoing is None or filesystem.exists(spark, swap.outgoing)
    superseded = target_cleared and filesystem.exists(spark, swap.path)
    return filesystem.exists(spark, swap.incoming) and not superseded


def _apply_swaps(spark: SparkSession, swaps: Sequence[_Swap]) -> None:
    with ExitStack() as rollback:
        for incoming, path, outgoing in swaps:
            to_archive = (
                [(path, outgoing)]
                if outgoing and filesystem.exists(spark, path)
                else []
            )
            for source, target in (*to_archive, (incoming, path)):
                filesystem.move(spark, source, target)
                rollback.callback(filesystem.move, spark, target, source)
        rollback.pop_all()
    for swap in swaps:
        spark.catalog.refreshByPath(swap.path)


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    names = filesystem.list_names(spark, _get_archive_path(spark, path))
    return [int(name) for name in names if name.isdecimal()]


def _get_archive_path(spark: SparkSession, path: str) -> str:
    parent, name = _split_path(spark, path)
    return f"{parent}/{ARCHIVE_FOLDER}/{name}"


def _split_path(spark: SparkSession, path: str) -> list[str]:
    return filesystem.qualify_path(spark, path).rsplit("/", 1)
