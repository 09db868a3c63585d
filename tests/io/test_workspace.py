from __future__ import annotations

from unittest import mock

import pytest

from feedmill.workspace import create_run_folder, get_shared_folder, run_concurrently


def test_creates_unique_run_folders_under_shared_folder(spark):
    first_dir = create_run_folder(spark, "job")
    second_dir = create_run_folder(spark, "job")
    assert first_dir != second_dir
    assert second_dir.startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext._jsc.isLocal.return_value = False
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
