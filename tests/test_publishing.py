"""Test that failed or repeated writes never lose a published result."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, raise_error, when

from aftergale.cli import main
from aftergale.errors import InputError
from aftergale.plans.context import Results
from aftergale.queries import cleaning, exposure, mortality
from aftergale.sources.csv_tables import read_stored_csv
from aftergale.storage import filesystem
from aftergale.storage.parquet import overwrite_tables_atomically
from aftergale.storage.publishing import list_archived_versions, roll_back
from tests.support.faults import crashing


class ResultStoreHarness:
    """Read and write a single result table of integer IDs as CSV or Parquet."""

    def __init__(self, spark, folder, kind):
        self.spark = spark
        self.folder = folder
        self.kind = kind
        self.path = str(folder / "ids")

    def write(self, df):
        results = Results(self.spark, str(self.folder))
        return (results.store_csv if self.kind == "csv" else results.store)("ids", df)

    def read(self, path=None):
        path = path or self.path
        schema = self.spark.range(0).schema
        is_csv = self.kind == "csv"
        df = (
            read_stored_csv(self.spark, path, schema)
            if is_csv
            else self.spark.read.parquet(path)
        )
        return sorted(row.id for row in df.collect())


@pytest.fixture(params=["csv", "parquet"])
def store(request, spark, tmp_path):
    store = ResultStoreHarness(spark, tmp_path / "with space", request.param)
    store.write(spark.range(3, numPartitions=2))
    return store


def make_failing_df(spark):
    """Return a DataFrame that fails on its last row, after other tasks have written their files."""
    failing_id = when(col("id") < 399, col("id")).otherwise(raise_error("a bad row"))
    return spark.range(400, numPartitions=4).select(failing_id.alias("id"))


def test_partial_write_failure_preserves_previous_result(spark, store):
    with pytest.raises(Exception, match="a bad row"):
        store.write(make_failing_df(spark))
    assert store.read() == [0, 1, 2]
    assert list_archived_versions(spark, store.path) == []


def test_failure_between_archive_and_publish_restores_previous_result(spark, store):
    with crashing(filesystem, "move", lambda _, source, target: "_draft" in source):
        store.write(spark.range(1))
    assert store.read() == [0, 1, 2]
    assert not [*store.folder.glob("_draft*")]


def test_job_can_overwrite_its_own_input(spark, store):
    store.write(store.write(spark.range(2)).select((col("id") + 10).alias("id")))
    assert store.read() == [10, 11]
    assert [*map(store.read, list_archived_versions(spark, store.path))] == [
        [0, 1, 2],
        [0, 1],
    ]


def test_rollback_restores_previous_versions_without_deleting_any(spark, store):
    for size in (2, 1):
        store.write(spark.range(size))
    assert main(["roll-back", "ids", "--output", str(store.folder)], spark) == 0
    assert store.read() == [0, 1]
    roll_back(spark, store.path)
    assert store.read() == [0, 1, 2]
    assert len([*store.folder.glob("_replaced/ids/withdrawn-*")]) == 2
    with pytest.raises(InputError, match="no earlier result"):
        roll_back(spark, store.path)


def test_failed_atomic_overwrite_leaves_all_tables_unchanged(spark, tmp_path):
    first = str(tmp_path / "first")
    second = str(tmp_path / "second")
    overwrite_tables_atomically({first: spark.range(1), second: spark.range(2)})
    with pytest.raises(Exception, match="a bad row"):
        overwrite_tables_atomically(
            {first: spark.range(5), second: make_failing_df(spark)}
        )
    assert [spark.read.parquet(path).count() for path in (first, second)] == [1, 2]


def publish_results(results, size, names=("first", "report/second", "new")):
    with results.together() as staged:
        for name in names:
            staged.store(name, results.spark.range(size, numPartitions=1))


def sizes(results):
    paths = map(results.path, ("first", "report/second", "new"))
    return [
        Path(path).exists() and results.spark.read.parquet(path).count()
        for path in paths
    ]


@pytest.fixture
def two_stored(results):
    publish_results(results, 1, ("first", "report/second"))
    return results


@contextmanager
def killed_after(moves):
    """Simulate a crash after ``moves`` filesystem moves, with no further moves or cleanup."""
    calls = count()
    with patch.object(filesystem.ManagedFolder, "remove"):
        with crashing(filesystem, "move", lambda *_: next(calls) >= moves):
            yield


def test_staged_results_are_visible_only_to_writer_until_commit(spark, two_stored):
    schema = spark.range(0).schema
    with two_stored.together() as staged:
        publish_results(staged, 2, ["first"])
        assert [
            staged.read(name, schema).count() for name in ("first", "report/second")
        ] == [2, 1]
        assert sizes(two_stored) == [1, 1, False]
    assert sizes(two_stored) == [2, 1, False]


@pytest.mark.parametrize("moves", range(5))
def test_failed_move_rolls_back_entire_commit(spark, two_stored, moves):
    calls = count()
    with crashing(filesystem, "move", lambda *_: next(calls) == moves):
        publish_results(two_stored, 2)
    assert sizes(two_stored) == [1, 1, False]
    assert (
        list_archived_versions(spark, two_stored.path("first"))
        == two_stored.recover()
        == []
    )


@pytest.mark.parametrize("moves", range(5))
def test_recovery_completes_commit_interrupted_at_any_move(spark, two_stored, moves):
    with killed_after(moves):
        publish_results(two_stored, 2)
    assert main(["recover", "--output", two_stored.folder], spark) == 0
    assert sizes(two_stored) == [2, 2, 2]
    roll_back(spark, two_stored.path("first"))
    assert two_stored.recover() == []
    assert sizes(two_stored) == [1, 2, 2]


@pytest.mark.parametrize("moves", [1, 2, 4])
def test_recovery_completes_commit_when_outage_prevents_rollback(two_stored, moves):
    calls = count()
    with crashing(filesystem, "move", lambda *_: next(calls) >= moves):
        publish_results(two_stored, 2)
    assert two_stored.recover()
    assert sizes(two_stored) == [2, 2, 2]


@pytest.mark.parametrize("moves", [0, 1, 4])
def test_recovery_does_not_overwrite_newer_results(two_stored, moves):
    with killed_after(moves):
        publish_results(two_stored, 2)
    publish_results(two_stored, 3)
    assert two_stored.recover() == []
    assert sizes(two_stored) == [3, 3, 3]


def test_rollback_of_multiple_results_is_atomic(spark, two_stored):
    publish_results(two_stored, 2)
    command = ["roll-back", "--output", two_stored.folder, "first", "report/second"]
    assert main([*command, "new"], spark) == 1
    assert sizes(two_stored) == [2, 2, 2]
    assert main(command, spark) == 0
    assert sizes(two_stored) == [1, 1, 2]


def test_recovery_does_not_publish_partially_staged_results(two_stored):
    with patch.object(filesystem.ManagedFolder, "remove"):
        with crashing(Results, "store", lambda _, name, df: name == "new"):
            publish_results(two_stored, 2)
    assert two_stored.recover() == []
    assert sizes(two_stored) == [1, 1, False]


@pytest.mark.parametrize(
    ("job", "failing_result"),
    [
        (mortality.mortality_report, "top_regions"),
        (exposure.storm_report, "by_month"),
        (cleaning.death_counts_validation, "quarantined_deaths"),
        (cleaning.cleaning_run, "clean_outcome"),
    ],
)
def test_failed_rerun_leaves_all_tables_unchanged(
    spark, odd_dir, results, job, failing_result
):
    def list_table_files():
        return {
            path
            for path in Path(results.folder).rglob("part-*")
            if "checks" not in path.parts
        }

    job(spark, odd_dir, results.folder)
    files_before = list_table_files()
    method = "store_csv" if job is cleaning.cleaning_run else "store"
    with crashing(Results, method, lambda _, name, df: name.endswith(failing_result)):
        job(spark, odd_dir, results.folder)
    assert list_table_files() == files_before
