from __future__ import annotations

import gzip
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import raise_error

from feedmill.formats import Target
from feedmill.sinks.datasets import write_lines
from feedmill.sinks.objects import resolve_bucket_path, upload_files, upload_lines
from feedmill.sinks.topics import (
    FolderTopicSink,
    KafkaTopicSink,
    to_kafka_columns,
    open_topic_sink,
)
from feedmill.storage import Storage
from tests.samples import make_lines_df, write_files
from tests.support import failing_once, measured_work, to_sorted_rows


def read_stored_bytes(path) -> bytes:
    part_files = sorted(path.glob("part-*")) if path.is_dir() else [path]
    return b"".join(part_file.read_bytes() for part_file in part_files)


def message(spark, value="ñ"):
    return spark.createDataFrame(
        [("news", None, value)], "topic string, msg_key string, msg_value string"
    )


@pytest.mark.parametrize("path", ["", " ", "/", None])
def test_rejects_empty_target_path(spark, path):
    lines_df = make_lines_df(spark, ["a"])
    for operation in (
        lambda: write_lines(lines_df, path),
        lambda: upload_lines(lines_df, path, "b"),
        lambda: open_topic_sink(path),
    ):
        with pytest.raises(ValueError, match="must not be empty"):
            operation()


def test_overwrite_preserves_target_on_failure_and_archives_it_on_success(
    spark, tmp_path
):
    target = write_files(tmp_path / "out", {"precious.txt": ["old"]})
    with pytest.raises(Exception, match="disk on fire"):
        write_lines(
            spark.range(1).select(
                raise_error("disk on fire").cast("string").alias("line")
            ),
            target,
        )
    assert [path.name for path in tmp_path.rglob("*")] == ["out", "precious.txt"]

    write_lines(spark.read.text(target).selectExpr("upper(value) AS line"), target)
    assert to_sorted_rows(spark.read.text(target)) == [("OLD",)]
    assert [
        path.read_text() for path in tmp_path.glob("_superseded/*/out/precious.txt")
    ] == ["old\n"]


@pytest.mark.parametrize("renames", [0, 1])
def test_overwrite_preserves_existing_dataset_when_rename_fails(
    spark, tmp_path, renames
):
    target = write_files(tmp_path / "out", {"precious.txt": ["old"]})
    with failing_once(Storage, "rename", renames), pytest.raises(OSError):
        write_lines(make_lines_df(spark, ["new"]), target)
    assert to_sorted_rows(spark.read.text(target)) == [("old",)]


@pytest.mark.parametrize("path", [".", "./", "..", "out/.."])
def test_rejects_overwriting_working_directory(spark, path):
    with mock.patch("feedmill.sinks.datasets.Storage") as mock_storage, pytest.raises(
        ValueError, match="of its own"
    ):
        mock_storage.side_effect = AssertionError("the file system must not be touched")
        write_lines(make_lines_df(spark, ["a"]), path)


def test_output_format_rejects_unsupported_codec():
    with pytest.raises(ValueError, match="null, deflate, snappy"):
        Target("avro", "GZIP")


def test_large_object_is_stored_byte_for_byte_in_ordered_parts(
    spark, tmp_path, many_partitions
):
    files = {
        "big.json": [f'{{"n": {n}}}' for n in range(4000)],
        "odd.json": ["", " ñ\t", "{cut", "{cut", "dos\r", ""],
    }
    write_files(tmp_path / "in", files)
    uploaded_df = upload_lines(
        make_lines_df(spark, files), str(tmp_path / "store"), "bucket"
    )

    sizes = {name: (tmp_path / "in" / name).stat().st_size for name in files}
    assert to_sorted_rows(uploaded_df) == [
        (f"bucket/{name}", len(lines), sizes[name]) for name, lines in files.items()
    ]
    assert len(list((tmp_path / "store/bucket/big.json").glob("part-*"))) > 3
    for name in files:
        assert (
            read_stored_bytes(tmp_path / "store/bucket" / name)
            == (tmp_path / "in" / name).read_bytes()
        )


def test_upload_files_preserves_bytes_for_any_name_and_content(
    spark, tmp_path, file_worker
):
    files = {
        "empty.json": b"",
        "_late.json": b"{}\n",
        "marked.json": b"\xef\xbb\xbf{}\r\n\xff",
        "z.json.gz": gzip.compress(b"{}\n"),
        "site 1/100%/z.json.gz": b"no final line feed",
        "big.json": b"{}\n" * 3000,
    }
    for content_by_name in ({**files, "_late.json": b"an earlier version"}, files):
        for name in content_by_name:
            (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / name).write_bytes(content_by_name[name])
        with measured_work(spark) as metrics:
            uploaded_df = upload_files(
                spark, str(tmp_path / "in"), str(tmp_path), "bucket", piece_bytes=4000
            )
    assert metrics["shuffled"] < 100
    assert to_sorted_rows(uploaded_df) == sorted(
        (f"bucket/{name}", data.count(b"\n"), len(data)) for name, data in files.items()
    )
    assert {
        name: read_stored_bytes(tmp_path / "bucket" / name) for name in files
    } == files
    assert len(list((tmp_path / "bucket/big.json").glob("part-*"))) == 3


def test_reupload_overwrites_only_matching_object(spark, tmp_path, file_worker):
    upload_lines(
        make_lines_df(spark, {"a": ["old", "old"], "b": ["kept"]}),
        str(tmp_path),
        "bucket",
    )
    assert to_sorted_rows(
        upload_lines(make_lines_df(spark, {"a": ["new"]}), str(tmp_path), "bucket")
    ) == [("bucket/a", 1, 4)]
    assert [read_stored_bytes(tmp_path / "bucket" / name) for name in "ab"] == [
        b"new\n",
        b"kept\n",
    ]


def test_upload_prevents_path_traversal_outside_bucket(spark, tmp_path):
    names = ["..", "../escaped", "/root", "_hidden", "a=b", "not packed.gz", "{x,y}*"]
    uploaded_df = upload_lines(
        make_lines_df(spark, {name: ["x"] for name in names}), str(tmp_path), "bucket"
    )
    assert to_sorted_rows(uploaded_df) == [(f"bucket/{name}", 1, 2) for name in names]
    assert [path.name for path in tmp_path.iterdir()] == ["bucket"]


def test_failed_upload_raises_and_preserves_existing_object(spark, tmp_path):
    upload_lines(make_lines_df(spark, {"a": ["old"]}), str(tmp_path), "bucket")
    failing_df = make_lines_df(spark, {"a": ["new"]}).withColumn(
        "line", raise_error("disk on fire").cast("string")
    )
    with pytest.raises(Exception, match="disk on fire"):
        upload_lines(failing_df, str(tmp_path), "bucket")
    assert read_stored_bytes(tmp_path / "bucket/a") == b"old\n"
    assert [
        path.name for path in (tmp_path / "bucket").iterdir() if path.suffix != ".crc"
    ] == ["a"]


def test_http_url_configures_s3_endpoint(spark):
    assert (
        resolve_bucket_path(spark, "http://store.example:9000", "made-up")
        == "s3a://made-up"
    )
    assert (
        spark.conf.get("fs.s3a.bucket.made-up.endpoint") == "http://store.example:9000"
    )


def test_folder_sink_deduplicates_by_delivery_id(spark, tmp_path):
    sink = open_topic_sink(str(tmp_path / "topics"))
    assert sink.received(spark).count() == 0
    for delivery_id in ("first", "first", None, None):
        sink.send(message(spark), delivery_id)
    assert to_sorted_rows(sink.received(spark)) == [("news", None, "ñ")] * 3


def test_folder_sink_raises_on_failed_delivery(spark, tmp_path):
    (tmp_path / "taken").write_text("a file, not a folder")
    with pytest.raises(Exception, match="taken"):
        FolderTopicSink(str(tmp_path / "taken")).send(message(spark))


def test_kafka_sink_encodes_utf8_and_requires_acks(spark):
    assert to_sorted_rows(to_kafka_columns(message(spark))) == [
        ("news", None, "ñ".encode())
    ]
    sink = open_topic_sink("kafka://broker.example:9092")
    assert sink == KafkaTopicSink("broker.example:9092")
    with mock.patch.object(DataFrameWriter, "save") as mock_save:
        sink.send(message(spark))
    mock_save.assert_called_once_with(
        format="kafka",
        **{"kafka.bootstrap.servers": "broker.example:9092", "kafka.acks": "all"},
    )
