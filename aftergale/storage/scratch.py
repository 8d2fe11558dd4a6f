"""Intermediate tables materialized in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from aftergale.storage.filesystem import ManagedFolder
from aftergale.storage.parquet import create_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Thread-local property holding the scratch folder of the current ``run_checkpointed_steps`` step.
_STEP_FOLDER_PROPERTY = "aftergale.step.folder"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    Local sessions fall back to a temporary folder. On a cluster the setting is required, because
    a temporary folder would not be shared between nodes.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aftergale-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return ``output_folder`` if set, otherwise a new path under the checkpoint folder."""
    return output_folder or f"{get_checkpoint_folder(spark)}/results-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table.

    The table is kept until the application or the enclosing ``run_checkpointed_steps`` step ends.
    Unlike a checkpoint, it gives the planner accurate size statistics and supports column pruning.
    """
    spark = df.sparkSession
    parent = spark.sparkContext.getLocalProperty(
        _STEP_FOLDER_PROPERTY
    ) or get_checkpoint_folder(spark)
    folder = ManagedFolder(spark, parent, "stage")
    staged_df = create_parquet(df, folder.path)
    folder.remove_at_exit()
    return staged_df


def run_checkpointed_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result and keeping at most two at a time.

    Once a result is written, the previous one is deleted, along with the step's staged tables and
    shuffle files. The final result is kept until the application exits.
    """
    spark, previous_folder = df.sparkSession, None
    for step in steps:
        folder = ManagedFolder(spark, get_checkpoint_folder(spark), "stage")
        with _step_folder(spark), releasing_shuffles(spark):
            df = create_parquet(step(df), folder.path)
        folder.remove_at_exit()
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return df


@contextmanager
def _step_folder(spark: SparkSession) -> Iterator[None]:
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), "step")
    sc = spark.sparkContext
    previous_path = sc.getLocalProperty(_STEP_FOLDER_PROPERTY)
    sc.setLocalProperty(_STEP_FOLDER_PROPERTY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_STEP_FOLDER_PROPERTY, previous_path)
        folder.remove()


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` like ``stage``, but delete the table when the ``with`` block exits."""
    folder = ManagedFolder(
        df.sparkSession, get_checkpoint_folder(df.sparkSession), "stage"
    )
    try:
        yield create_parquet(df, folder.path)
    finally:
        folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
