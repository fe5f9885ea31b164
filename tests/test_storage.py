"""Tests for keyed table upserts and compaction, commit atomicity and the scratch directory."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from panelcast import workspace
from panelcast.sources.commits import CommitLog, LoadId
from panelcast.sources.keyed_table import KeyedTable
from tests.support import SimulatedCrash, make_df, stop


def contents(table):
    return dict(table.read().collect())


def test_upserts_replace_by_key_and_compact_into_new_base(spark, folder):
    table = KeyedTable(
        folder, {"key": "bigint", "value": "string"}, ("key",), max_changes=3
    )
    assert contents(table) == {}
    table.upsert(make_df(spark, key=[1, 2], value=["a", "b"]))
    table.upsert(make_df(spark, key=[2, 3], value=["c", "d"]), LoadId("daily", 0))
    table.upsert(make_df(spark, key=[3], value=["e"]))
    assert contents(table) == {1: "a", 2: "c", 3: "e"}
    table.upsert(make_df(spark, key=[1], value=["f"]))
    table.upsert(make_df(spark, key=[2, 3], value=["c", "d"]), LoadId("daily", 0))
    assert contents(table) == {1: "f", 2: "c", 3: "e"}
    assert (len(table.commits.folders()), len(table.commits.unused_folders())) == (1, 4)


def test_small_changes_are_merged_without_rewriting_a_large_base(spark, folder):
    table = KeyedTable(
        folder, {"key": "bigint", "value": "string"}, ("key",), max_changes=2
    )
    table.upsert(spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS value"))
    (base_folder,) = table.commits.folders()
    table.upsert(make_df(spark, key=[1, 2], value=["a", "b"]))
    table.upsert(make_df(spark, key=[2], value=["c"]))
    assert (table.commits.folders()[0], len(table.commits.folders())) == (
        base_folder,
        2,
    )
    assert (
        contents(table).items() >= {1: "a", 2: "c"}.items()
        and table.read().count() == 5000
    )


def test_uncommitted_rows_are_not_visible_after_crash(spark, folder):
    table = KeyedTable(folder, {"key": "bigint", "value": "string"}, ("key",))
    table.upsert(make_df(spark, key=[1], value=["a"]))
    with pytest.raises(SimulatedCrash), table.commits.new_folder(
        LoadId("late")
    ) as uncommitted_folder:
        make_df(spark, key=[1], value=["lost"]).write.parquet(uncommitted_folder.path)
        stop()
    assert contents(table) == {1: "a"}
    assert not table.commits.has_applied(LoadId("late"))


def test_second_concurrent_commit_fails(folder):
    commit_log = CommitLog(folder)
    with pytest.raises(
        FileExistsError
    ), commit_log.new_folder(), commit_log.new_folder() as committed_folder:
        pass
    assert commit_log.folders() == [committed_folder]


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert workspace.get_scratch_dir(spark).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_scratch_dir(cluster_session)
