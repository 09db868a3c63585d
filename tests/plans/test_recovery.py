"""Tests for failure recovery: quarantine replay, strict reads, interrupted runs and unloadable files."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from feedmill import workspace
from feedmill.errors import MalformedFileError
from feedmill.messages import (
    COMPLETION_TOPIC,
    IMPLEMENT_TOPIC,
    VEHICLE_TOPIC,
    build_file_messages,
    read_messages,
)
from feedmill.operators import quarantine
from feedmill.plans.engagement.daily import run_daily
from feedmill.plans.engagement.load import EngagementLoad
from feedmill.plans.outputs.recovery import recover_stopped_runs
from feedmill.plans.telemetry.lines import judge_lines
from feedmill.plans.telemetry.replay import repair_lines, replay_quarantine
from feedmill.plans.telemetry.split import TelemetrySplit
from feedmill.plans.telemetry.strict import read_strictly
from feedmill.schemas.telemetry import TELEMETRY_LINE
from feedmill.sinks.shards import ShardedDataset
from feedmill.sinks.topics import FolderTopicSink
from feedmill.streaming import announced_files
from tests.samples import (
    EDGE_CASE_JSON_VALUES,
    TELEMETRY_RECORD,
    make_engagement_line,
    make_lines_df,
    make_telemetry_line,
    replace_json_field,
    write_files,
)
from tests.support import assert_same_rows, count_jobs, failing_once, to_sorted_rows

MESSAGES_SCHEMA = "topic string, msg_key string, msg_value string"


def test_repair_casts_numeric_strings_to_numbers(spark):
    raw_lines, expected_lines = [], []
    for path, field in TELEMETRY_LINE.walk(source_keys=True):
        for value in (
            *EDGE_CASE_JSON_VALUES,
            '" +1800"',
            '"1800.0"',
            '"-.5e1"',
            '"007"',
            '"2147483648"',
            '"1e39"',
        ):
            parsed, expected_value = json.loads(value), value
            if isinstance(parsed, str) and field.kind in (
                "int",
                "long",
                "float",
                "double",
            ):
                if re.fullmatch(r" *[+-]?\d+ *", parsed):
                    expected_value = str(int(parsed))
                elif re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", parsed):
                    expected_value = repr(float(parsed))
            raw_lines.append(replace_json_field(TELEMETRY_RECORD, path, value))
            expected_lines.append(
                replace_json_field(TELEMETRY_RECORD, path, expected_value)
            )
    assert_same_rows(
        repair_lines(make_lines_df(spark, raw_lines))
        .filter("is_recovered")
        .selectExpr("line_id", "to_json(record)"),
        judge_lines(make_lines_df(spark, expected_lines))
        .filter("reason IS NULL")
        .selectExpr("line_id", "to_json(record)"),
    )


@pytest.mark.parametrize(
    "stop", [(ShardedDataset, "write", 1), (quarantine, "write_parquet", 1)]
)
def test_telemetry_replay_is_idempotent_and_keeps_unrepairable_lines_quarantined(
    spark, tmp_path, stop
):
    repairable_line = make_telemetry_line(
        Engine_RPM=" +1800",
        Diagnostic_Data={"Component Temperatures_C": {"Engine": "91.9"}},
    )
    lines = [
        make_telemetry_line(),
        repairable_line,
        make_telemetry_line(Engine_RPM="1800.0"),
        "{",
    ]
    split = TelemetrySplit(str(tmp_path))
    split.write(make_lines_df(spark, lines), whole_files=False)
    unrepairable_rows = to_sorted_rows(split.quarantined(spark).filter("line_id > 1"))
    with failing_once(*stop), pytest.raises(OSError):
        replay_quarantine(spark, split)
    for _ in range(2):
        assert to_sorted_rows(
            replay_quarantine(spark, split).select("line_id", "reason")
        ) == [(1, "vehicle")]
    vehicles_df = split.vehicles(spark).select(
        "Engine_RPM", "Diagnostic_Data.Component_Temperatures_C.Engine"
    )
    assert (to_sorted_rows(vehicles_df), split.implements(spark).count()) == (
        [(1800, 91), (2000, 92)],
        2,
    )
    assert to_sorted_rows(split.quarantined(spark)) == unrepairable_rows


def test_strict_read_returns_all_fields_or_raises_on_first_invalid_line(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path,
        {
            "good.json": [make_telemetry_line()] * 2,
            "bad.json": [make_telemetry_line(), "", "[]"],
        },
    )
    records_df = read_strictly(spark, f"{input_dir}/good.json")
    assert (records_df.columns, records_df.count()) == (list(TELEMETRY_RECORD), 2)
    with pytest.raises(
        MalformedFileError, match=r"Line 2 of .*/bad\.json is not sound: malformed"
    ):
        read_strictly(spark, input_dir)


def test_recovery_sends_missing_messages_once_and_reports_incomplete_datasets(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    topics = FolderTopicSink(str(tmp_path / "topics"))
    load = EngagementLoad(f"{output_dir}/fan_engagement.avro", f"{output_dir}/bad")
    TelemetrySplit(str(output_dir), "run").write(
        make_lines_df(spark, [make_telemetry_line()] * 20).repartition(2)
    )
    run_daily(
        spark, lambda: make_lines_df(spark, [make_engagement_line()]), load, topics
    )
    (output_dir / "batch/sensors_run-00001-of-00002.parquet").write_bytes(b"")

    def recover() -> list[tuple]:
        recovery = recover_stopped_runs(
            spark, str(output_dir), topics.received(spark), topics
        )
        assert to_sorted_rows(recovery.incomplete.select("data_entity", "problem")) == [
            ("Sensors", "empty_shard")
        ]
        return to_sorted_rows(
            read_messages(recovery.sent).select("topic", "data_entity")
        )

    file_notifications = [("telemetry_batch", None)] * 2 + [
        ("telemetry_streaming", None)
    ] * 2
    assert recover() == [
        ("data_notifications", "VehicleTelemetry"),
        *file_notifications,
    ]
    assert recover() == []
    for shard in output_dir.glob("fan_engagement.avro-*"):
        os.utime(shard, (0, shard.stat().st_mtime + 86_400))
    assert recover() == [("data_notifications", "FanEngagement")]
    assert topics.received(spark).count() == 7


def test_recovery_parses_each_message_once_and_handles_edge_case_messages(
    spark, tmp_path
):
    split = TelemetrySplit(str(tmp_path / "out"), "run")
    topics = FolderTopicSink(str(tmp_path / "topics"))
    split.run(make_lines_df(spark, [make_telemetry_line()] * 20).repartition(2), topics)

    def make_completion_message(location: str | None, status: str = "success") -> str:
        payload = {
            "event_type": "data_processing_completed",
            "status": status,
            "location": location,
        }
        return json.dumps({**payload, "processed_at": "9999-01-01 00:00:00"})

    # Synthetic messages. Only the one with a Unicode escape marks a dataset as complete.
    escaped = make_completion_message(f"file:{split.vehicle_path}").replace(
        "_completed", "_\\u0063ompleted"
    )
    failed = make_completion_message(f"file:{split.implement_path}", "failure")
    edge_cases = [
        escaped,
        escaped,
        failed,
        make_completion_message(None),
        "data_processing_completed",
        "",
        None,
    ]
    topics.send(
        spark.createDataFrame(
            [(COMPLETION_TOPIC, None, value) for value in edge_cases], MESSAGES_SCHEMA
        )
    )

    with mock.patch(
        "feedmill.plans.outputs.recovery.read_messages", wraps=read_messages
    ) as read_messages_spy:
        recovery = recover_stopped_runs(
            spark, split.folder, topics.received(spark), topics
        )
    assert to_sorted_rows(
        read_messages(recovery.sent).select("kind", "data_entity")
    ) == [("completion", "Sensors")]
    assert (
        read_messages_spy.call_args.args[0]
        .filter("contains(msg_value, 'file_generated')")
        .isEmpty()
    )


def test_file_loader_loads_once_across_restarts_and_skips_bad_files_until_repaired(
    spark, tmp_path
):
    split = TelemetrySplit(str(tmp_path / "lake"), "run")
    topics = FolderTopicSink(str(tmp_path / "topics"))
    split.run(make_lines_df(spark, [make_telemetry_line()] * 3).coalesce(1), topics)
    (shard,) = Path(split.folder).glob("streaming/*.avro")
    truncated_file = shard.with_name("cut.avro")
    external_file = tmp_path / "outside.avro"
    output_dir = str(tmp_path / "downstream")
    truncated_file.write_bytes(shard.read_bytes()[:40])
    external_file.write_bytes(shard.read_bytes())

    def send_file_notifications(*paths: Path) -> None:
        files = [(VEHICLE_TOPIC, f"file:{path}") for path in paths]
        topics.send(
            build_file_messages(
                spark.createDataFrame(files, "topic string, file_path string")
            )
        )

    def run_loader() -> list[tuple]:
        announced_files.start_file_loader(
            topics.follow(spark), split.folder, output_dir
        ).awaitTermination()
        return to_sorted_rows(announced_files.summarise_units(spark, output_dir))

    send_file_notifications(
        shard, truncated_file, external_file, shard.parent, shard.with_name("gone.avro")
    )
    topics.send(
        spark.createDataFrame(
            [(VEHICLE_TOPIC, "k", "{")],
            "topic string, msg_key string, msg_value string",
        )
    )
    with failing_once(announced_files, "write_parquet"), pytest.raises(
        StreamingQueryException
    ):
        run_loader()
    assert run_loader() == [
        ("implement", "PLNTR-001", 3, 3, 18),
        ("vehicle", "AGR-001", 3, 3, 2000),
    ]
    quarantine_counts_df = (
        announced_files.read_quarantined_messages(spark, output_dir)
        .groupBy("reason")
        .count()
    )
    assert to_sorted_rows(quarantine_counts_df) == [
        ("invalid", 1),
        ("missing", 3),
        ("unreadable", 1),
    ]

    truncated_file.write_bytes(shard.read_bytes())
    send_file_notifications(shard, truncated_file)
    assert run_loader() == [
        ("implement", "PLNTR-001", 3, 3, 18),
        ("vehicle", "AGR-001", 6, 6, 2000),
    ]


def test_file_loader_job_count_does_not_grow_with_files_per_batch(
    spark, tmp_path, file_worker
):
    def count_loader_jobs(num_shards: int) -> int:
        split = TelemetrySplit(f"{tmp_path}/{num_shards}/lake")
        topics = FolderTopicSink(f"{tmp_path}/{num_shards}/topics")
        split.run(
            make_lines_df(spark, [make_telemetry_line()] * 12)
            .coalesce(1)
            .repartition(num_shards),
            topics,
        )
        loader_args = (
            topics.follow(spark),
            split.folder,
            f"{tmp_path}/{num_shards}/downstream",
        )
        return count_jobs(
            spark,
            lambda: announced_files.start_file_loader(*loader_args).awaitTermination(),
        )

    assert 0 < count_loader_jobs(6) <= count_loader_jobs(1)


def test_file_loader_handles_invalid_and_duplicate_messages_without_rewriting_validation_results(
    spark, tmp_path, file_worker
):
    split = TelemetrySplit(str(tmp_path / "lake"), "run")
    topics = FolderTopicSink(str(tmp_path / "topics"))
    split.run(make_lines_df(spark, [make_telemetry_line()] * 3).coalesce(1), topics)
    output_dir = str(tmp_path / "downstream")
    bad_messages = [(VEHICLE_TOPIC, None, None), (IMPLEMENT_TOPIC, "k", "")]
    # The corrupt files and the messages are synthetic test data.
    for topic, name in (
        (VEHICLE_TOPIC, "damaged.avro"),
        (IMPLEMENT_TOPIC, "damaged.parquet"),
    ):
        (tmp_path / "lake" / name).write_text("neither Avro nor Parquet")
        for path in (f"file:{split.folder}/{name}", f"file:{split.folder}/gone", None):
            bad_messages.append(
                (
                    topic,
                    None,
                    json.dumps({"event": "file_generated", "file_path": path}),
                )
            )
    topics.send(
        topics.received(spark).union(
            spark.createDataFrame(bad_messages * 2, MESSAGES_SCHEMA)
        )
    )

    def run_loader() -> list[tuple]:
        with mock.patch.object(
            workspace, "store_table", wraps=workspace.store_table
        ) as store_table_spy:
            announced_files.start_file_loader(
                topics.follow(spark), split.folder, output_dir
            ).awaitTermination()
        units = to_sorted_rows(announced_files.summarise_units(spark, output_dir))
        assert units == [
            ("implement", "PLNTR-001", 3, 3, 18),
            ("vehicle", "AGR-001", 3, 3, 2000),
        ]
        validation_write_counts.append(
            sum(
                "problem" in call.args[0].columns
                for call in store_table_spy.call_args_list
            )
        )
        return to_sorted_rows(
            announced_files.read_quarantined_messages(spark, output_dir)
            .groupBy("reason")
            .count()
        )

    validation_write_counts = []
    assert run_loader() == [("invalid", 8), ("missing", 4), ("unreadable", 4)]
    topics.send(spark.createDataFrame(bad_messages[:1], MESSAGES_SCHEMA))
    assert run_loader() == [("invalid", 9), ("missing", 4), ("unreadable", 4)]
    assert max(validation_write_counts) <= 1
