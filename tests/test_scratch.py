from unittest import mock

import pytest

from zoneflow import scratch


@pytest.fixture
def shared(spark, tmp_path):
    """Patch the shared scratch root to a temporary directory containing an unrelated file."""
    (tmp_path / "not ours").touch()
    with mock.patch.object(scratch, "shared_root", return_value=str(tmp_path)):
        yield tmp_path


def test_scratch_scope_removes_only_its_own_directories(spark, shared):
    with scratch.scratch_scope():
        assert scratch.store(spark.range(3), "numbers").count() == 3
        assert len(list(shared.iterdir())) == 2
    assert [entry.name for entry in shared.iterdir()] == ["not ours"]


def test_iteration_store_retains_only_latest_state(spark, shared):
    store = scratch.IterationStore(spark, "loop")
    state_df = store.advance(spark.range(3))
    state_df = store.advance(state_df.selectExpr("id * 2 AS id"))
    assert sorted(row.id for row in state_df.collect()) == [0, 2, 4]
    assert len(list(shared.glob("*/*"))) == 1


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_root(cluster_session)

    cluster_session.conf.get.return_value = "hdfs:///scratch"
    assert scratch.shared_root(cluster_session) == "hdfs:///scratch"
