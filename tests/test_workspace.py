"""Tests for intermediate result storage. Sessions are mocked because a process has only one."""

from unittest.mock import Mock

import pytest

from legwork import workspace
from legwork.errors import LegworkError
from legwork.sources.files import Storage
from legwork.workspace import CHECKPOINT_SETTING, scratch_folder, shared_folder


def create_mock_session(master, **conf):
    context = Mock(master=master)
    context.getCheckpointDir.return_value = None
    return Mock(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    spark = create_mock_session("yarn", **{CHECKPOINT_SETTING: "hdfs:///shared"})
    shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_raises_without_checkpoint_config(master):
    with pytest.raises(LegworkError, match=CHECKPOINT_SETTING):
        shared_folder(create_mock_session(master))


def test_local_mode_does_not_require_checkpoint_config():
    spark = create_mock_session("local[4]")
    shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "x")
    second = scratch_folder(spark, "x")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


def test_cleanup_removes_only_temporary_results(spark):
    retained_df = workspace.materialize_parquet(spark.range(3), "lasting")
    with workspace.temporary_results(spark):
        temp_df = workspace.materialize_parquet(retained_df.filter("id > 0"), "passing")
        result_df = workspace.materialize(temp_df)
    assert not any(map(Storage(spark).exists, temp_df.inputFiles()))
    assert (retained_df.count(), result_df.count()) == (3, 2)
    assert spark.conf.get(workspace.SHUFFLE_CLEANUP_SETTING) == "false"
