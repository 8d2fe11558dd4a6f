"""Tests for the shared checkpoint folder and versioned table storage."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from aftergale.storage import filesystem
from aftergale.storage.scratch import (
    get_checkpoint_folder,
    stage,
    run_checkpointed_steps,
    staged,
)
from aftergale.storage.versioned import Change, VersionedTable
from tests.support.compare import assert_rows
from tests.support.faults import crashing

SCHEMA = "key string, year int, value int"
KEY_COLUMNS = ["key", "year"]
INITIAL_ROWS = [("a", 2010, 1), (None, 2010, 2), ("a", 2011, 3), ("a", None, 4)]


def make_fake_cluster_session(**conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_folder():
    assert (
        get_checkpoint_folder(
            make_fake_cluster_session(**{"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_cluster_session())


def test_stage_writes_to_checkpoint_folder_and_staged_cleans_up_on_exit(spark):
    persistent_df = stage(spark.range(3))
    with staged(persistent_df) as temporary_df:
        assert_rows(temporary_df, persistent_df)
    folder = get_checkpoint_folder(spark).removeprefix("file:")
    assert all(
        folder in file and filesystem.exists(spark, file)
        for file in persistent_df.inputFiles()
    )
    assert not any(filesystem.exists(spark, file) for file in temporary_df.inputFiles())


def test_checkpointed_steps_clean_up_inputs_and_staged_files(spark):
    files = []

    def double_ids(df):
        assert not any(filesystem.exists(spark, file) for file in files)
        doubled_df = stage(df.selectExpr("2 * id AS id"))
        files.extend([*df.inputFiles(), *doubled_df.inputFiles()])
        return doubled_df

    assert_rows(
        run_checkpointed_steps(spark.range(3), [double_ids] * 3), [(0,), (8,), (16,)]
    )
    assert files and not any(filesystem.exists(spark, file) for file in files)
    assert not any("/step-" in file for file in stage(spark.range(1)).inputFiles())


@pytest.fixture
def stored(spark, table, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA)
    versioned_table.upsert(table(SCHEMA, *INITIAL_ROWS), KEY_COLUMNS, Change("feed", 0))
    return versioned_table


def test_upsert_rewrites_only_affected_year_partitions(table, stored):
    unaffected_files = stored.read({2011, 0}).inputFiles()
    stored.upsert(
        table(SCHEMA, (None, 2010, 20), ("b", 2012, 5)), KEY_COLUMNS, Change("feed", 1)
    )
    assert_rows(
        stored.read(),
        [("a", 2010, 1), (None, 2010, 20), *INITIAL_ROWS[2:], ("b", 2012, 5)],
    )
    assert sorted(stored.read({2011, 0}).inputFiles()) == sorted(unaffected_files)
    assert [stored.has_applied(Change("feed", n)) for n in range(3)] == [
        True,
        True,
        False,
    ]


def test_uncommitted_upsert_is_not_visible_to_readers(table, stored):
    with crashing(filesystem, "publish_text"):
        stored.upsert(table(SCHEMA, ("a", 2010, 9)), KEY_COLUMNS, Change("feed", 1))
    assert_rows(stored.read(), INITIAL_ROWS)
    assert not stored.has_applied(Change("feed", 1))


def test_writer_deletes_only_its_own_superseded_data(spark, table, stored):
    existing_folders = set(Path(stored.path).glob("data-*"))
    writer = VersionedTable(spark, stored.path, SCHEMA)
    for value in range(4):
        previous_df = writer.read()
        writer.replace(table(SCHEMA, ("a", 2010, value)), writer.partitions())
    assert_rows(previous_df, [("a", 2010, 2)])
    remaining_folders = set(Path(stored.path).glob("data-*"))
    assert existing_folders < remaining_folders
    assert len(remaining_folders - existing_folders) == 2


def test_append_compacts_batches(spark, table, tmp_path):
    log_table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(12):
        log_table.append(table(SCHEMA, ("a", 2010, batch_id)), Change("feed", batch_id))
        assert len(log_table.partitions()) == (batch_id + 1).bit_count()
    assert_rows(log_table.read(), [("a", 2010, batch_id) for batch_id in range(12)])
    assert len(list(tmp_path.glob("data-*"))) == 4


def test_resolve_arrow_path_requires_qualified_paths(spark, tmp_path):
    _, path = filesystem.resolve_arrow_path(
        filesystem.qualify_path(spark, f"{tmp_path}/a b%20")
    )
    assert path == f"{tmp_path}/a b%20"
    with pytest.raises(ValueError, match="no scheme"):
        filesystem.resolve_arrow_path("/scratch")
    with patch.object(filesystem, "FileSystem") as mock_filesystem:
        filesystem.resolve_arrow_path("s3a://made-up/a b")
    mock_filesystem.from_uri.assert_called_once_with("s3://made-up/a%20b")


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "version.json")
    filesystem.publish_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        filesystem.publish_text(spark, path, "second")
    assert filesystem.read_text(spark, path) == "first"
