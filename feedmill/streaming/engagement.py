"""Streaming jobs for the engagement feed: continuous ingestion and running totals per race."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions.times import period_start
from feedmill.operators.merged_table import MergedTable
from feedmill.plans.engagement.daily import build_completion_message
from feedmill.plans.engagement.load import EngagementLoad
from feedmill.plans.engagement.records import kept_records
from feedmill.schemas import Schema
from feedmill.schemas.engagement import ENGAGEMENT
from feedmill.sinks.topics import TopicSink
from feedmill.storage import Storage
from feedmill.streaming.batches import for_each_batch

_METRIC_COLUMNS = (
    "record_count",
    "seconds_watched",
    "prediction_clicks",
    "merchandising_clicks",
    "late_count",
)


def get_streaming_load(
    folder: str, schema: Schema = ENGAGEMENT, time_zone: str = "UTC"
) -> EngagementLoad:
    """Return an :class:`EngagementLoad` for reading the dataset and quarantine that :func:`start_load` writes."""
    return EngagementLoad(
        f"{folder}/fan_engagement", f"{folder}/quarantine", schema, time_zone
    )


def start_load(
    lines: DataFrame,
    folder: str,
    topic_sink: TopicSink,
    schema: Schema = ENGAGEMENT,
    time_zone: str = "UTC",
    every: str | None = None,
) -> StreamingQuery:
    """Append each batch's records as Avro, quarantine its invalid lines, and then send a completion message."""
    stream_load = get_streaming_load(folder, schema, time_zone)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_load = replace(stream_load, batch=f"batch={batch_id}")
        # The quarantine is written last, so once it is committed the whole batch has been written.
        if not Storage(spark).is_committed(batch_load.quarantine_path):
            batch_load.load(batch_df)
        location = batch_load.dataset(spark).path
        topic_sink.send(build_completion_message(spark, location), delivery=location)

    return for_each_batch(lines, folder, load_batch, every)


def race_totals(spark: SparkSession, folder: str) -> MergedTable:
    """Return the table maintained by :func:`start_race_totals`, with one row per ``race_id`` and ``window_start``."""
    return MergedTable(
        spark,
        f"{folder}/totals",
        ["race_id", "window_start"],
        dict.fromkeys(_METRIC_COLUMNS, "sum"),
    )


def start_race_totals(
    lines: DataFrame,
    folder: str,
    window_seconds: int = 300,
    late_after_seconds: int = 3600,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain engagement totals per race and window, counting late records separately.

    Lateness is based on each record's ``received_at`` rather than a watermark, so the totals don't depend
    on read order, and a record that is days late is still included in its window's ``late_count``.
    """
    totals = race_totals(lines.sparkSession, folder)
    is_late = f"unix_micros(received_at) - unix_micros(event_time) > {late_after_seconds * 1_000_000}"
    metrics_df = (
        kept_records(lines)
        .withColumns(
            {
                "window_start": period_start(col("event_time"), window_seconds),
                "is_late": expr(is_late),
            }
        )
        .selectExpr(
            "race_id",
            "window_start",
            "int(NOT is_late) AS record_count",
            "if(is_late, 0, seconds_watched) AS seconds_watched",
            "int(prediction_clicked AND NOT is_late) AS prediction_clicks",
            "int(merchandising_clicked AND NOT is_late) AS merchandising_clicks",
            "int(is_late) AS late_count",
        )
    )
    return for_each_batch(
        metrics_df,
        folder,
        lambda batch_df, batch_id: totals.merge(batch_id, batch_df),
        every,
    )
