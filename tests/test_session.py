"""Tests for the checkpoint directory, temporary Spark config overrides and concurrent jobs."""

from unittest.mock import Mock

import pytest

from skyledger.session import (
    run_concurrently,
    make_scratch_path,
    ensure_checkpoint_dir,
    shuffle_partitions,
    write_settings,
)


def _mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_uses_configured_checkpoint_dir():
    assert make_scratch_path(
        _mock_cluster_session("hdfs:///shared/"), "replay"
    ).startswith("hdfs:///shared/replay-")


def test_cluster_session_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(_mock_cluster_session(None))


def test_shuffle_partition_count_is_restored_after_failure(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(InterruptedError, match="^3$"), shuffle_partitions(spark, 3):
        raise InterruptedError(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_write_settings_are_restored_on_outermost_exit_even_after_failure(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with pytest.raises(InterruptedError, match="^48$"), write_settings(spark):
        with write_settings(spark):
            pass
        raise InterruptedError(spark.conf.get(config_key))
    assert spark.conf.get(config_key) == "0"


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
