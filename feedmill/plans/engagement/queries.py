"""Run the engagement jobs on the ``engagement_lines`` table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from feedmill.functions.times import timestamp_literal
from feedmill.messages import COMPLETION_MEMBERS, read_messages
from feedmill.operators.json_profile import detect_schema_drift
from feedmill.operators.ordering import split_by_arrival
from feedmill.plans.engagement import audience
from feedmill.plans.engagement.click_model import score_merchandise_clicks
from feedmill.plans.engagement.daily import run_daily
from feedmill.plans.engagement.dedup import deduplicate
from feedmill.plans.engagement.incremental import IncrementalLoad
from feedmill.plans.engagement.load import EngagementLoad, select_quarantine_rows
from feedmill.plans.engagement.records import (
    EPOCH_FIELD,
    select_report_columns,
    convert_local_times_to_epoch,
    validate_lines,
    kept_records,
)
from feedmill.plans.engagement.replay import replay_quarantine
from feedmill.plans.engagement.totals import FanTotals
from feedmill.schemas.engagement import ENGAGEMENT
from feedmill.sinks.datasets import store_table
from feedmill.sinks.topics import FolderTopicSink
from feedmill.sources.tables import read_repartitioned
from feedmill.workspace import create_run_folder


def engagement_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load all lines into deflate-compressed Avro, quarantining invalid ones, and return the stored records."""
    load = _create_load(spark)
    load.load(_lines(spark, tables))
    return select_report_columns(load.records(spark))


def engagement_rejected_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Write the lines that fail validation to a quarantine table, and return it."""
    rejected = store_table(
        select_quarantine_rows(validate_lines(_lines(spark, tables))),
        _create_load(spark).quarantine,
    )
    return rejected.select("line_id", "file_name", "reason", "bad_fields", "line")


def engagement_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the keys and JSON types observed in the feed to show what the load drops."""
    return detect_schema_drift(_lines(spark, tables), ENGAGEMENT.without(EPOCH_FIELD))


def engagement_daily_run(
    spark: SparkSession, tables: str, clock: datetime = datetime(2024, 9, 20)
) -> DataFrame:
    """Run the daily job, and return its completion message with the loaded and rejected counts."""
    load = _create_load(spark)
    sink = FolderTopicSink(create_run_folder(spark, "topics"))
    run_daily(spark, lambda: _lines(spark, tables), load, sink, clock=clock)
    return read_messages(sink.received(spark)).select(
        "topic",
        "msg_key",
        "msg_value",
        *COMPLETION_MEMBERS,
        load.records(spark).agg(count("*")).scalar().alias("rows_loaded"),
        load.quarantined(spark).agg(count("*")).scalar().alias("lines_rejected"),
    )


def engagement_epoch_in_zone(
    spark: SparkSession, tables: str, zone: str = "America/Santiago"
) -> DataFrame:
    """Convert each line's local time to epoch milliseconds, flagging times in DST gaps or overlaps."""
    return convert_local_times_to_epoch(_lines(spark, tables), zone)


def engagement_incremental_load(
    spark: SparkSession,
    tables: str,
    first_run_at: datetime = datetime(2024, 9, 8, 0, 30),
) -> DataFrame:
    """Load lines received before ``first_run_at``, then the rest, then a no-op rerun; return daily totals per run."""
    lines = _lines(spark, tables)
    dataset = IncrementalLoad(spark, create_run_folder(spark, "engagement-by-day"))
    for snapshot_df in (
        lines.filter(col("received_at") < timestamp_literal(first_run_at)),
        lines,
        lines,
    ):
        dataset.run(snapshot_df)
    return (
        dataset.records()
        .groupBy("event_date", "run_no")
        .agg(
            count("*").alias("row_count"),
            F.sum("EngagementMetric_secondswatched").alias("seconds_watched"),
        )
    )


def engagement_quarantine_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Load all lines, replay the quarantine, and return the recovered records."""
    load = _create_load(spark)
    load.load(_lines(spark, tables))
    return select_report_columns(replay_quarantine(spark, load), "line_id")


def engagement_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Write records deduplicated by fan, race and time, and return them with copy counts and conflict flags."""
    output = f"{create_run_folder(spark, 'engagement-distinct')}/fan_engagement.avro"
    return deduplicate(_read_valid_records(spark, tables), output).drop(
        "timestamp_text"
    )


def fan_totals_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge batches of lines, in arrival order, into lifetime totals per fan."""
    totals = FanTotals(spark, create_run_folder(spark, "fan-totals"))
    for batch_id, batch in split_by_arrival(_lines(spark, tables), "line_id").items():
        totals.merge(batch_id, kept_records(batch))
    return totals.read()


def race_engagement_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Return audience, watch time and click rates by race, country and device, with subtotals."""
    return audience.engagement_rollup(_read_valid_records(spark, tables))


def fan_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each fan's viewing sessions, and which of them lead from a prediction to merchandise."""
    return audience.viewing_sessions(_read_valid_records(spark, tables))


def race_peak_audience(spark: SparkSession, tables: str) -> DataFrame:
    """Return the peak number of concurrent fans for each race."""
    return audience.peak_audience(_read_valid_records(spark, tables))


def race_reach_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct fans for each race and for the season to date."""
    return audience.estimate_reach(_read_valid_records(spark, tables))


def merchandise_click_model(
    spark: SparkSession, tables: str, training_cutoff: datetime = datetime(2024, 8, 1)
) -> DataFrame:
    """Train on the records before ``training_cutoff``, and predict merchandise click probability for the rest."""
    return score_merchandise_clicks(_read_valid_records(spark, tables), training_cutoff)


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_repartitioned(spark, tables, "engagement_lines")


def _read_valid_records(spark: SparkSession, tables: str) -> DataFrame:
    return kept_records(_lines(spark, tables))


def _create_load(spark: SparkSession) -> EngagementLoad:
    folder = create_run_folder(spark, "engagement")
    return EngagementLoad(f"{folder}/fan_engagement.avro", f"{folder}/quarantine")
