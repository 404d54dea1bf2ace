from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import functions as F

from signalcast.storage import files, sinks, workspace
from signalcast.storage.table import StoredTable
from tests.building import create_df, collect_sorted, write_files
from tests.stopping import SimulatedFailure, stop_at_commit

TABLE_SCHEMA = "name string, key int, value int"
SPECIAL_CHARS_NAME = "a/b=% {é}*"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(spark, str(tmp_path), F.col("name"))
    stored_table.write(
        create_df(
            spark,
            TABLE_SCHEMA,
            [
                (SPECIAL_CHARS_NAME, 1, 10),
                (SPECIAL_CHARS_NAME, 2, 20),
                ("other", 3, 30),
            ],
        ),
        notes={"step": 1},
    )
    return stored_table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    before_df = table.read()
    unaffected_files = table.read(["other"]).inputFiles()
    table.upsert(
        create_df(spark, TABLE_SCHEMA, [(SPECIAL_CHARS_NAME, 2, 21), ("new", 4, 40)]),
        ["key"],
    )
    assert collect_sorted(StoredTable(spark, table.path).read(), "key", "value") == [
        (1, 10),
        (2, 21),
        (3, 30),
        (4, 40),
    ]
    assert table.read(["other"]).inputFiles() == unaffected_files
    assert collect_sorted(before_df, "value") == [(10,), (20,), (30,)]


def test_failed_write_leaves_rows_and_notes_unchanged(spark, table):
    with stop_at_commit(), pytest.raises(SimulatedFailure):
        table.overwrite(create_df(spark, TABLE_SCHEMA, [("new", 4, 40)]), {"step": 2})
    reopened_table = StoredTable(spark, table.path)
    assert (reopened_table.read().count(), reopened_table.notes()) == (3, {"step": 1})
    assert len(reopened_table.unused_folders()) == 1


def test_write_from_stale_snapshot_is_rejected(spark, table):
    stale_df = table.read()
    StoredTable(spark, table.path, F.col("name")).write(
        create_df(spark, TABLE_SCHEMA, [("other", 4, 40)])
    )
    with pytest.raises(FileExistsError, match="another run"):
        table.write(stale_df, replacing=[SPECIAL_CHARS_NAME, "other"])
    assert table.read().count() == 4


def test_save_does_not_overwrite_unmanaged_files(spark, tmp_path):
    write_files(tmp_path, {"labels/mine.txt": "keep me"})
    with pytest.raises(FileExistsError, match="mine.txt"):
        sinks.save(spark.range(1), str(tmp_path), "labels")
    assert (tmp_path / "labels" / "mine.txt").exists()


def test_overwritten_output_is_archived_and_hidden_from_readers(spark, tmp_path):
    for n_rows in (3, 2):
        sinks.save(spark.range(n_rows), str(tmp_path), "runs/batch=1")
    (archived_path,) = tmp_path.glob("_replaced/*/runs/batch=1")
    assert spark.read.parquet(str(archived_path)).count() == 3
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 2


def test_compaction_merges_appended_files_and_preserves_rows(spark, table):
    for key in (4, 5):
        table.write(create_df(spark, TABLE_SCHEMA, [("other", key, 0)]))
    rows_before = collect_sorted(table.read())
    table.compact(max_folders=2)
    assert (
        collect_sorted(table.read()) == rows_before
        and len(table.read().inputFiles()) == 2
    )


def test_reader_finds_latest_of_many_commits(spark, table):
    reader = StoredTable(spark, table.path)
    for step in range(2, 13):
        table.write(table.read([]), notes={"step": step})
        assert StoredTable(spark, table.path).notes() == {"step": step}
    assert reader.notes() == {"step": 12}


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    files.publish_json(spark, f"{tmp_path}/commit.json", 1)
    with pytest.raises(FileExistsError):
        files.publish_json(spark, f"{tmp_path}/commit.json", 2)
    assert files.read_json(spark, f"{tmp_path}/commit.json") == 1


def test_workspace_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.new_temp_path(spark, "job").startswith(f"{checkpoint_dir}/job-")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
