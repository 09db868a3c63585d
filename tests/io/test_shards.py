from __future__ import annotations

import itertools
from contextlib import suppress
from datetime import datetime, timedelta, timezone
from unittest import mock

import pytest

from feedmill.formats import Target
from feedmill.plans.outputs.retention import find_superseded_files
from feedmill.schemas import Field, record
from feedmill.sinks.shards import ShardedDataset
from feedmill.storage import Storage


def dataset(spark, base_dir) -> ShardedDataset:
    return ShardedDataset(
        spark,
        f"{base_dir}/numbers",
        Target("avro", "null"),
        record("Number", Field("id", "long")),
    )


def read_stored_ids(spark, base_dir) -> list[int]:
    return sorted(row.id for row in dataset(spark, base_dir).read().collect())


def test_write_overwrites_all_shards_and_appended_data(spark, tmp_path, file_worker):
    dataset(spark, tmp_path).write(spark.range(0, 6, 1, 3))
    for df in (spark.range(6, 7), spark.range(50, 60)):
        dataset(spark, tmp_path).addition("late").write(df, keep_earlier=True)
    assert read_stored_ids(spark, tmp_path) == list(range(7))

    dataset(spark, tmp_path).write(spark.range(10, 16, 1, 3))
    assert read_stored_ids(spark, tmp_path) == list(range(10, 16))
    dataset(spark, tmp_path).write(spark.range(0))
    assert read_stored_ids(spark, tmp_path) == []
    assert sorted(path.name for path in tmp_path.glob("[!.]*")) == [
        "_superseded",
        "numbers-00000-of-00001.avro",
    ]


@pytest.mark.parametrize("renames", range(7))
def test_write_is_atomic_when_any_rename_fails(spark, tmp_path, renames):
    dataset(spark, tmp_path).write(spark.range(0, 4, 1, 2))
    dataset(spark, tmp_path).addition("late").write(spark.range(4, 5, 1, 1))
    original_rename = Storage.rename
    call_counter = itertools.count()

    def rename_or_fail(*args):
        if next(call_counter) >= renames:
            raise OSError("stopped for the test")
        original_rename(*args)

    with mock.patch.object(Storage, "rename", rename_or_fail), suppress(OSError):
        dataset(spark, tmp_path).write(spark.range(10, 14, 1, 2))
    assert read_stored_ids(spark, tmp_path) == (
        [10, 11, 12, 13] if renames else [0, 1, 2, 3, 4]
    )
    dataset(spark, tmp_path).write(spark.range(20, 22, 1, 1))
    assert read_stored_ids(spark, tmp_path) == [20, 21]


def test_retention_lists_only_files_superseded_by_library_before_cutoff(
    spark, tmp_path
):
    now = datetime.now(timezone.utc)
    assert find_superseded_files(spark, str(tmp_path), now).count() == 0
    for _ in range(2):
        dataset(spark, tmp_path).write(spark.range(0, 2, 1, 1))
    (tmp_path / "_superseded/notes.txt").write_text("someone else's")
    (superseded_file,) = tmp_path.glob("_superseded/*/numbers-*")
    assert (
        find_superseded_files(spark, str(tmp_path), now - timedelta(hours=1)).count()
        == 0
    )
    assert find_superseded_files(
        spark, str(tmp_path), now + timedelta(hours=1)
    ).collect() == [(f"file:{superseded_file}", superseded_file.stat().st_size)]
