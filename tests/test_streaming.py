"""Streaming tests covering incremental input, mid-batch failures, and recovery after a restart."""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedmill.expected import expected_sql
from feedmill.messages import read_messages
from feedmill.plans.engagement import load
from feedmill.plans.engagement.records import select_report_columns
from feedmill.plans.telemetry.synthetic import (
    FileDestination,
    TopicDestination,
    generate_lines,
    read_generated,
)
from feedmill.sinks.shards import ShardedDataset
from feedmill.sinks.topics import FolderTopicSink
from feedmill.sources.lines import stream_lines
from feedmill.sources.tables import read_table, stream_table
from feedmill.storage import Storage
from feedmill.streaming import engagement, notifications, synthetic, telemetry
from tests.samples import make_telemetry_line, write_files
from tests.support import (
    assert_same_rows,
    read_avro_header,
    failing_once,
    measured_work,
    to_sorted_rows,
    run_sql,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "stream")


@pytest.fixture
def expected(awkward_tables):
    return lambda name: run_sql(awkward_tables, expected_sql(name))


@pytest.fixture
def feed_with_a_stop(spark, awkward_tables, tmp_path):
    """Stream a table in three micro-batches. The second fails once at ``failure_point`` and is retried on restart."""

    def run_batches(
        table: str,
        start_query: Callable[[DataFrame], StreamingQuery],
        *failure_point: object,
    ) -> None:
        source_df = read_table(spark, awkward_tables, table)
        input_dir = str(tmp_path / "inbox")
        batched_df = source_df.coalesce(1).selectExpr(
            "*", "pmod(monotonically_increasing_id(), 3) AS delivery"
        )
        for batch_id in range(3):
            batched_df.filter(f"delivery = {batch_id}").drop("delivery").write.mode(
                "append"
            ).parquet(input_dir)
            stream_df = spark.readStream.schema(source_df.schema).parquet(input_dir)
            if batch_id == 1:
                with failing_once(*failure_point), pytest.raises(
                    StreamingQueryException
                ):
                    start_query(stream_df).awaitTermination()
            else:
                start_query(stream_df).awaitTermination()

    return run_batches


@pytest.mark.parametrize("stop", [(load, "write_parquet"), (FolderTopicSink, "send")])
def test_engagement_load_publishes_one_notification_per_batch(
    spark, folder, feed_with_a_stop, expected, stop
):
    topic_sink = FolderTopicSink(f"{folder}/topics")
    feed_with_a_stop(
        "engagement_lines",
        lambda df: engagement.start_load(df, folder, topic_sink),
        *stop,
    )
    outputs = engagement.get_streaming_load(folder)
    assert_same_rows(
        select_report_columns(outputs.records(spark)), expected("engagement_load")
    )
    expected_rejected = expected("engagement_rejected_lines")
    assert_same_rows(
        outputs.quarantined(spark).select(*expected_rejected.column_names),
        expected_rejected,
    )
    assert to_sorted_rows(
        read_messages(topic_sink.received(spark)).select("location")
    ) == [
        (f"file:{outputs.output}/batch={batch_id}/fan_engagement",)
        for batch_id in range(3)
    ]


def test_race_totals_do_not_double_count_after_restart(
    spark, folder, feed_with_a_stop, expected
):
    feed_with_a_stop(
        "engagement_lines",
        lambda df: engagement.start_race_totals(df, folder),
        Storage,
        "write_marker",
    )
    assert_same_rows(
        engagement.race_totals(spark, folder).read(),
        expected("engagement_window_stream"),
    )


@pytest.mark.parametrize("stop", [(ShardedDataset, "write"), (FolderTopicSink, "send")])
def test_split_notifications_match_written_files(
    spark, folder, feed_with_a_stop, expected, stop
):
    topic_sink = FolderTopicSink(f"{folder}/topics")
    feed_with_a_stop(
        "telemetry_lines",
        lambda df: telemetry.start_split(df, folder, topic_sink),
        *stop,
    )
    outputs = telemetry.get_streaming_split(folder)
    assert_same_rows(outputs.overview(spark), expected("telemetry_split_stream"))
    expected_rejected = expected("telemetry_rejected_lines")
    assert_same_rows(
        outputs.quarantined(spark).select(*expected_rejected.column_names),
        expected_rejected,
    )
    output_dirs = (outputs.vehicle_path, outputs.implement_path)
    written_files = [
        path
        for output_dir in output_dirs
        for path in Path(output_dir).glob("batch=*/[!.]*-of-*")
    ]
    assert to_sorted_rows(
        read_messages(topic_sink.received(spark)).select("file_path")
    ) == sorted((f"file:{path}",) for path in written_files)


def test_redelivered_lines_are_deduplicated_after_restart(
    spark, folder, feed_with_a_stop, expected
):
    feed_with_a_stop(
        "telemetry_lines",
        lambda df: telemetry.start_dedup(df, folder),
        telemetry,
        "write_avro",
    )
    deduped_df = telemetry.read_deduplicated_vehicles(spark, folder).select(
        "Vehicle_ID", "Timestamp", "Engine_RPM"
    )
    assert to_sorted_rows(deduped_df) == to_sorted_rows(
        expected("telemetry_dedup_stream").select(
            ["vehicle_id", "timestamp_text", "engine_rpm"]
        )
    )
    assert read_avro_header(folder)[0] == "snappy"


def test_dedup_does_not_rescan_previous_batches(spark, folder, tmp_path):
    files = {
        f"{batch}.json": [
            make_telemetry_line(Engine_RPM=5 * batch + n) for n in range(10)
        ]
        for batch in range(10)
    }
    with measured_work(spark) as metrics:
        query = telemetry.start_dedup(
            stream_lines(spark, write_files(tmp_path / "in", files), 1), folder
        )
        query.awaitTermination()
    assert (query.lastProgress.batchId, metrics["read"]) == (9, 100)
    assert telemetry.read_deduplicated_vehicles(spark, folder).count() == 55


@pytest.mark.parametrize(
    "stop", [(Storage, "remove_own_folders"), (Storage, "write_marker")]
)
def test_alerts_are_not_duplicated_after_restart(
    spark, folder, feed_with_a_stop, expected, stop
):
    feed_with_a_stop(
        "telemetry_records", lambda df: telemetry.start_alerts(df, folder), *stop
    )
    assert_same_rows(
        telemetry.read_alerts(spark, folder), expected("telemetry_alert_stream")
    )
    assert (
        spark.read.parquet(f"{folder}/alerts/segments/*/rows")
        .filter("on_count < 3")
        .count()
        == 0
    )


def test_consumer_processes_exactly_once_and_retains_invalid_messages(
    spark, folder, feed_with_a_stop, expected
):
    feed_with_a_stop(
        "notifications",
        lambda df: notifications.start_consumer(df, folder),
        notifications,
        "write_parquet",
        1,
    )
    events_df = notifications.read_events(spark, folder)
    invalid_df = notifications.read_invalid_messages(spark, folder)
    assert_same_rows(events_df, expected("notification_consume_stream"))
    assert_same_rows(
        invalid_df.drop("msg_value"),
        events_df.filter("kind = 'invalid'").select(*events_df.columns[:4]),
    )
    assert invalid_df.filter("msg_value = '42'").count() == 1


def test_multi_file_table_is_processed_in_bounded_batches(
    spark, folder, awkward_tables, expected
):
    query = notifications.start_consumer(
        stream_table(spark, awkward_tables, "notifications", 1), folder
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    assert_same_rows(
        notifications.read_events(spark, folder),
        expected("notification_consume_stream"),
    )


def test_streaming_feed_resumes_numbering_and_matches_batch_feed(
    spark, folder, awkward_tables, feed_with_a_stop
):
    def collect_without_timestamps(df):
        return [
            (row.record_no, {**json.loads(row.line), "Timestamp": None})
            for row in df.orderBy("record_no").collect()
        ]

    destination = FileDestination(f"{folder}/lines")
    feed_with_a_stop(
        "telemetry_records",
        lambda df: synthetic.start_feed(df, folder, destination),
        Storage,
        "write_marker",
    )
    count = read_table(spark, awkward_tables, "telemetry_records").count()
    assert collect_without_timestamps(
        read_generated(spark, destination.path)
    ) == collect_without_timestamps(generate_lines(spark, count))


def test_streaming_feed_publishes_from_rate_source_to_topic(spark, folder):
    topic_sink = FolderTopicSink(f"{folder}/topics")
    query = synthetic.start_feed(
        synthetic.read_rate_stream(spark, 50),
        folder,
        TopicDestination(topic_sink),
        every="1 second",
    )
    try:
        deadline = time.monotonic() + 60
        while (
            not any(progress.numInputRows for progress in query.recentProgress)
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        assert query.isActive
    finally:
        query.stop()
    assert (
        topic_sink.received(spark).filter("msg_value LIKE '%\"AGR-050\"%'").count() == 1
    )
