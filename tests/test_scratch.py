"""Test that intermediate tables use the configured shared directory, never a cluster node's local disk."""

from types import SimpleNamespace

import pytest

from duebook.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_result,
    new_scratch_path,
)


def fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    paths = {new_scratch_path(session, "step") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith("hdfs:///shared/duebook/step-") for path in paths)


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(fake_cluster_session({}), "step")


def test_materialize_result_removes_only_its_own_intermediate_tables(
    own_spark, tmp_path
):
    existing_df = materialize(own_spark.range(3))
    result = materialize_result(
        lambda: materialize(existing_df).union(materialize_result(lambda: existing_df))
    )
    assert len(list(tmp_path.rglob("step-*"))) == 2
    assert (existing_df.count(), result.count()) == (3, 6)
