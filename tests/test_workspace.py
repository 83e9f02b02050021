"""Tests for intermediate table locations and concurrent execution of independent steps."""

from types import SimpleNamespace

import pytest

from wattledger import workspace
from wattledger.session import setting, run_concurrently


def make_fake_cluster_session(settings: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_never_falls_back_to_local_dir():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.new_working_path(configured_session, "x").startswith(
        "hdfs:///shared/w"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_working_path(make_fake_cluster_session({}), "x")


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)


def test_setting_is_restored_after_exception(spark):
    with pytest.raises(KeyError), setting(spark, "spark.sql.shuffle.partitions", 3):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
