from __future__ import annotations

from unittest import mock

import pytest

from feedmill.operators import merged_table
from feedmill.operators.merged_table import MergedTable
from feedmill.storage import Storage
from tests.support import failing_once, to_sorted_rows


def batch(spark, *rows):
    return spark.createDataFrame(rows, "key int, total bigint")


def table(spark, table_dir, fan_in=16):
    return MergedTable(spark, str(table_dir), ["key"], {"total": "sum"}, fan_in)


@pytest.mark.parametrize("fan_in", [2, 16])
def test_merge_upserts_rows_and_skips_replayed_batches(spark, tmp_path, fan_in):
    table(spark, tmp_path, fan_in).merge("a", batch(spark, (1, 1), (1, 2), (25, 5)))
    table(spark, tmp_path, fan_in).merge("b/2", batch(spark, (1, 10), (2, 20)))
    table(spark, tmp_path, fan_in).merge("b/2", batch(spark, (1, 10), (2, 20)))
    table(spark, tmp_path, fan_in).merge("a", batch(spark, (1, 1), (1, 2), (25, 5)))
    table(spark, tmp_path, fan_in).merge("nothing", batch(spark))
    table(spark, tmp_path, fan_in).merge("c", batch(spark, (2, 1), (-30, 7)))
    assert to_sorted_rows(table(spark, tmp_path, fan_in).read()) == [
        (-30, 7),
        (1, 13),
        (2, 21),
        (25, 5),
    ]


def test_merges_between_compactions_do_not_read_or_list_segments(spark, tmp_path):
    with mock.patch.object(
        merged_table, "read_parquet"
    ) as mock_read, mock.patch.object(Storage, "matches") as mock_list:
        for batch_id in range(10):
            table(spark, tmp_path).merge(
                batch_id, spark.sql("SELECT 1 AS key, 1L AS total")
            )
    assert (mock_read.call_count, mock_list.call_count) == (0, 0)
    assert to_sorted_rows(table(spark, tmp_path).read()) == [(1, 10)]


@pytest.mark.parametrize("fan_in", [2, 16])
def test_merge_failure_before_commit_leaves_table_unchanged(spark, tmp_path, fan_in):
    table(spark, tmp_path, fan_in).merge(0, batch(spark, (1, 1)))
    with failing_once(Storage, "write_marker"), pytest.raises(OSError):
        table(spark, tmp_path, fan_in).merge(1, batch(spark, (1, 5), (25, 5)))
    assert to_sorted_rows(table(spark, tmp_path, fan_in).read()) == [(1, 1)]
    table(spark, tmp_path, fan_in).merge(1, batch(spark, (1, 5), (25, 5)))
    assert to_sorted_rows(table(spark, tmp_path, fan_in).read()) == [(1, 6), (25, 5)]


def test_writer_compacts_segments_and_deletes_only_its_own(spark, tmp_path):
    table(spark, tmp_path).merge("earlier writer", batch(spark, (1, 1)))
    (other_writer_segment,) = (tmp_path / "segments").iterdir()
    writer = table(spark, tmp_path, fan_in=2)
    for batch_id in range(4):
        snapshot_df = writer.read()
        writer.merge(batch_id, batch(spark, (1, 1)))
        assert to_sorted_rows(snapshot_df) == [(1, batch_id + 1)]
    assert len(list((tmp_path / "segments").iterdir())) == 3
    assert writer.outdated_folders() == [str(other_writer_segment)]
