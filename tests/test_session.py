"""Tests for Spark sessions, session configuration and the shared scratch directory."""

from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from loadquay.errors import LoadError
from loadquay.scratch import (
    LOCAL_SCRATCH_VARIABLE,
    Workspace,
    new_scratch_path,
    scratch_root,
)
from loadquay.session import (
    build_session,
    run_concurrently,
    clone_session,
    temporary_defaults,
)
from tests.support import settings


def test_cloned_session_inherits_config_without_modifying_parent(spark):
    # Leave a config value in the active session that cannot be set on another session.
    build_session("loadquay-tests", {"spark.task.maxFailures": "7"})
    with settings(spark, {"test.own": "caller"}):
        clone = clone_session(spark, {"test.own": "default", "test.open": "default"})
    assert (clone.conf.get("test.own"), clone.conf.get("test.open")) == (
        "caller",
        "default",
    )
    assert spark.conf.get("test.open", None) is None
    assert SparkSession.getActiveSession().conf.get("test.open", None) is None


def test_temporary_defaults_preserve_caller_config_and_reset_on_exit(spark):
    with settings(spark, {"test.own": "caller"}):
        with temporary_defaults(spark, {"test.own": "default", "test.open": "default"}):
            assert spark.conf.get("test.own") == "caller"
            assert spark.conf.get("test.open") == "default"
        assert spark.conf.get("test.own") == "caller"
    assert spark.conf.get("test.open", None) is None


def test_actions_run_concurrently(spark):
    barrier = Barrier(3, timeout=30)
    assert sorted(run_concurrently(spark, [barrier.wait] * 3)) == [0, 1, 2]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_failed_job_cleans_up_its_scratch_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("loadquay.scratch.scratch_root", lambda _: str(tmp_path))
    (tmp_path / "of another job").mkdir()
    with pytest.raises(Exception, match="broken row"), Workspace(spark) as workspace:
        stored_df = workspace.store(spark.range(1, numPartitions=1))
        workspace.store(
            stored_df.selectExpr("IF(id = 0, raise_error('broken row'), id) AS id")
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["of another job"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_scratch_dir(master, monkeypatch):
    monkeypatch.setenv(LOCAL_SCRATCH_VARIABLE, "/local/disk")
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(LoadError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_requires_explicit_scratch_dir(monkeypatch):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    monkeypatch.delenv(LOCAL_SCRATCH_VARIABLE, raising=False)
    with pytest.raises(LoadError, match="spark.checkpoint.dir"):
        scratch_root(session)
    monkeypatch.setenv(LOCAL_SCRATCH_VARIABLE, "/local/disk")
    assert [scratch_root(session)] == checkpoint_dirs == ["/local/disk"]
