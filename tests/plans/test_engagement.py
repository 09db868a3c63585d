from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql.functions import col

from feedmill.errors import SchemaViolation
from feedmill.expected import expected_sql
from feedmill.functions.times import timestamp_literal
from feedmill.plans.engagement import incremental, queries
from feedmill.plans.engagement.audience import estimate_reach
from feedmill.plans.engagement.click_model import score_merchandise_clicks
from feedmill.plans.engagement.daily import run_daily
from feedmill.plans.engagement.dedup import deduplicate
from feedmill.plans.engagement.load import EngagementLoad
from feedmill.plans.engagement.records import kept_records
from feedmill.plans.engagement.replay import replay_quarantine
from feedmill.plans.engagement.totals import FanTotals
from feedmill.sinks.topics import FolderTopicSink
from feedmill.sources.lines import create_landing_table
from feedmill.sources.tables import read_table
from feedmill.storage import Storage
from tests.samples import make_engagement_line, make_lines_df, write_files
from tests.support import (
    compute_roc_auc,
    assert_same_rows,
    read_avro_header,
    failing_once,
    to_sorted_rows,
    run_sql,
)

# Synthetic lines: one valid, one truncated, one with an invalid timestamp and one with invalid field types.
LINES = [
    make_engagement_line(Timestamp_unix="ignored"),
    make_engagement_line()[:-1],
    make_engagement_line(FanID="F2", Timestamp="2024-01-05T03:04:05.5Z"),
    make_engagement_line(FanID=None, PredictionClicked=1),
]


@pytest.fixture
def load(tmp_path):
    return EngagementLoad(str(tmp_path / "records"), str(tmp_path / "quarantine"))


def test_loads_files_as_deflate_avro_in_configured_time_zone(spark, tmp_path):
    load = EngagementLoad(
        str(tmp_path / "records"), str(tmp_path / "quarantine"), zone="America/Santiago"
    )
    for _ in range(2):
        load.load_files(spark, write_files(tmp_path / "in", {"day.json": LINES}))

    codec, fields = read_avro_header(load.output)
    assert (codec, len(fields)) == ("deflate", 9)
    assert fields.pop("Timestamp_unix") == {
        "type": "long",
        "logicalType": "timestamp-millis",
    }
    assert set(fields.values()) == {"string", "int", "boolean"}
    assert to_sorted_rows(
        load.records(spark).selectExpr("FanID", "unix_millis(Timestamp_unix)")
    ) == [("F1", 1704434645000)]
    assert to_sorted_rows(
        load.quarantined(spark).select("reason", "bad_fields", "line")
    ) == [
        ("malformed", [], LINES[1]),
        ("schema", ["FanID", "PredictionClicked"], LINES[3]),
        ("timestamp", [], LINES[2]),
    ]


def test_fail_on_violation_raises_and_preserves_previous_output(spark, load):
    strict_load = EngagementLoad(load.output, load.quarantine, fail_on_violation=True)
    strict_load.load(make_lines_df(spark, LINES[:3]))
    with pytest.raises(SchemaViolation, match="FanID, PredictionClicked"):
        strict_load.load(make_lines_df(spark, LINES * 2))
    assert strict_load.records(spark).count() == 1


def test_rejects_overlapping_output_paths():
    for quarantine_dir in ("out/records", "out/./records/", "out", "out/records/bad"):
        with pytest.raises(ValueError, match="must not overlap"):
            EngagementLoad("out/records", quarantine_dir)
    assert EngagementLoad("out/records", "out/records_bad")


def test_daily_run_publishes_completion_notification(spark, small_tables):
    (run,) = queries.engagement_daily_run(spark, small_tables).collect()
    assert (run.topic, run.msg_key) == ("data_notifications", None)
    assert json.loads(run.msg_value) == {
        "event_type": "data_processing_completed",
        "data_entity": "FanEngagement",
        "status": "success",
        "location": run.location,
        "processed_at": "2024-09-20 00:00:00",
        "source_system": "fan_engagement_etl",
    }
    assert (
        run.rows_loaded
        == run_sql(small_tables, expected_sql("engagement_load")).num_rows
    )
    assert (
        run.rows_loaded + run.lines_rejected
        == read_table(spark, small_tables, "engagement_lines").count()
    )


@pytest.mark.parametrize(
    "owner, step", [(EngagementLoad, "load"), (FolderTopicSink, "send")]
)
def test_failed_daily_step_is_retried_after_five_minutes(
    spark, tmp_path, load, owner, step
):
    topic_sink = FolderTopicSink(str(tmp_path / "topics"))
    with failing_once(owner, step), mock.patch(
        "feedmill.plans.engagement.daily.time"
    ) as mock_time:
        run_daily(spark, lambda: make_lines_df(spark, LINES), load, topic_sink)
    mock_time.sleep.assert_called_once_with(300)
    assert (load.records(spark).count(), topic_sink.received(spark).count()) == (1, 1)


def test_no_notification_is_sent_when_load_fails_twice(spark, load):
    topic_sink = mock.Mock()
    read_input = mock.Mock(side_effect=OSError("no input"))
    with pytest.raises(OSError, match="no input"):
        run_daily(spark, read_input, load, topic_sink, retry_delay=timedelta(0))
    assert (read_input.call_count, topic_sink.send.call_count) == (2, 0)


def test_incremental_load_ingests_each_line_exactly_once_after_failure(spark, tmp_path):
    lines_df = make_lines_df(
        spark, [make_engagement_line(Timestamp="1969-12-31 23:00:00"), *LINES, LINES[0]]
    )
    dataset = incremental.IncrementalLoad(spark, str(tmp_path))
    assert dataset.run(lines_df.where("line_id BETWEEN 1 AND 2")) == 1
    with failing_once(incremental, "write_parquet", after_calls=1), pytest.raises(
        OSError
    ):
        dataset.run(lines_df)
    assert (dataset.records().count(), dataset.quarantined().count()) == (1, 1)

    assert (dataset.run(lines_df), dataset.run(lines_df)) == (2, None)
    expected = [(date(1969, 12, 31), 2), (date(2024, 1, 5), 1), (date(2024, 1, 5), 2)]
    assert to_sorted_rows(dataset.records().select("event_date", "run_no")) == expected
    assert to_sorted_rows(dataset.quarantined().select("line_id")) == [(2,), (3,), (4,)]
    assert read_avro_header(tmp_path / "records")[0] == "deflate"


def test_incremental_load_of_growing_directory_matches_full_reload(
    spark, tmp_path, load
):
    def make_fan_lines(prefix: str, count: int) -> list[str]:
        return [make_engagement_line(FanID=f"{prefix}{i}") for i in range(count)]

    dataset = incremental.IncrementalLoad(spark, str(tmp_path / "by_day"))
    input_dir = tmp_path / "in"
    dataset.run(
        create_landing_table(
            spark, write_files(input_dir, {"a.json": make_fan_lines("a", 3)})
        )
    )
    write_files(input_dir / "site", {"a.json": make_fan_lines("s", 2)})
    dataset.run(
        create_landing_table(
            spark,
            write_files(
                input_dir,
                {"a.json": make_fan_lines("a", 4), "b.json": make_fan_lines("b", 70)},
            ),
        )
    )
    load.load_files(spark, str(input_dir))
    assert_same_rows(
        dataset.records().drop("run_no", "event_date"), load.records(spark)
    )


@pytest.mark.parametrize("renames", [0, 1, 4])
def test_quarantine_replay_is_idempotent_after_failure(spark, load, renames):
    load.load(make_lines_df(spark, LINES).coalesce(1))
    with failing_once(Storage, "rename", renames), pytest.raises(OSError):
        replay_quarantine(spark, load)
    for _ in range(2):
        replay_quarantine(spark, load)
        assert to_sorted_rows(load.records(spark).select("FanID")) == [("F1",), ("F2",)]
    assert to_sorted_rows(load.quarantined(spark).select("reason")) == [
        ("malformed",),
        ("schema",),
    ]

    load.load(make_lines_df(spark, LINES[2:]))
    replay_quarantine(spark, load)
    assert to_sorted_rows(load.records(spark).select("FanID")) == [("F2",)]


def test_deduplicate_keeps_first_occurrence(spark, load):
    lines = [
        make_engagement_line(Timestamp="2024-1-5 3:4:5"),
        make_engagement_line(DeviceType="Mobile"),
        make_engagement_line(FanID="f1"),
    ]
    deduped_df = deduplicate(kept_records(make_lines_df(spark, lines)), load.output)
    assert to_sorted_rows(deduped_df.select("fan_id", "copy_count", "conflicting")) == [
        ("F1", 2, True),
        ("f1", 1, False),
    ]
    assert to_sorted_rows(load.records(spark).select("FanID", "Timestamp")) == [
        ("F1", "2024-1-5 3:4:5"),
        ("f1", "2024-01-05 03:04:05"),
    ]


@pytest.mark.parametrize("stop_at", ["write_marker", "remove_own_folders"])
def test_fan_totals_do_not_double_count_after_failed_merge(spark, tmp_path, stop_at):
    def merge(batch_id, *race_ids):
        records_df = kept_records(
            make_lines_df(
                spark, [make_engagement_line(RaceID=race_id) for race_id in race_ids]
            )
        )
        FanTotals(spark, str(tmp_path)).merge(batch_id, records_df)

    with mock.patch.object(Storage, stop_at, side_effect=OSError), pytest.raises(
        OSError
    ):
        merge("a", "R01", "R02")
    merge("a", "R01", "R02")
    merge("b", "R02", "R03")
    merge("a", "R01", "R02")
    assert to_sorted_rows(
        FanTotals(spark, str(tmp_path)).read().select("record_count", "race_count")
    ) == [(4, 3)]


@pytest.mark.parametrize("folder", ["tables", "awkward_tables"])
def test_reach_is_estimated_within_five_percent(
    spark, request, many_partitions, folder
):
    tables = request.getfixturevalue(folder)
    exact_rows = to_sorted_rows(run_sql(tables, expected_sql("exact_reach")))
    for actual, expected in zip(
        to_sorted_rows(queries.race_reach_approx(spark, tables)),
        exact_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_reach_stays_accurate_for_many_fans_and_races(spark, many_partitions):
    records_df = spark.range(400_000).selectExpr(
        "format_string('R%03d', id DIV 2000) AS race_id", "string(id DIV 2) AS fan_id"
    )
    for race_no, (_, count, race_reach, season_reach) in enumerate(
        to_sorted_rows(estimate_reach(records_df)), 1
    ):
        assert (count, race_reach, season_reach) == (
            2000,
            pytest.approx(1000, rel=0.05),
            pytest.approx(1000 * race_no, rel=0.05),
        )


def test_click_model_beats_watch_time_baseline_without_label_leakage(spark, tables):
    cutoff = datetime(2024, 8, 1)
    records_df = kept_records(read_table(spark, tables, "engagement_lines"))
    is_holdout = col("event_time") >= timestamp_literal(cutoff)
    holdout = (
        records_df.where(is_holdout)
        .select("line_id", "seconds_watched")
        .toPandas()
        .set_index("line_id")
        .sort_index()
    )
    scored = (
        queries.merchandise_click_model(spark, tables)
        .toPandas()
        .set_index("line_id")
        .sort_index()
    )
    assert scored.index.equals(holdout.index) and scored.probability.between(0, 1).all()
    assert compute_roc_auc(scored.label, scored.probability) > compute_roc_auc(
        scored.label, holdout.seconds_watched
    )
    assert scored.probability.mean() == pytest.approx(scored.label.mean(), abs=0.05)

    flipped_labels_df = records_df.withColumn(
        "merchandising_clicked", col("merchandising_clicked") != is_holdout
    )
    rescored = (
        score_merchandise_clicks(flipped_labels_df, cutoff)
        .toPandas()
        .set_index("line_id")
        .sort_index()
    )
    assert list(rescored.probability) == pytest.approx(
        list(scored.probability), abs=1e-6
    )
