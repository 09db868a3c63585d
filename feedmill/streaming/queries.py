"""Run each streaming job over a landing table until all available data has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.plans.engagement.records import select_report_columns
from feedmill.plans.telemetry.synthetic import FileDestination, read_generated
from feedmill.sinks.topics import FolderTopicSink
from feedmill.sources.tables import stream_table
from feedmill.streaming import engagement, notifications, synthetic, telemetry
from feedmill.workspace import create_run_folder


def engagement_load_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the engagement stream, sending a completion message per batch, and return the stored records."""
    lines = stream_table(spark, tables_dir, "engagement_lines")
    folder = create_run_folder(spark, "engagement-live")
    engagement.start_load(
        lines, folder, FolderTopicSink(f"{folder}/topics")
    ).awaitTermination()
    return select_report_columns(engagement.get_streaming_load(folder).records(spark))


def engagement_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return engagement totals per race and five-minute window, counting late records separately."""
    lines = stream_table(spark, tables_dir, "engagement_lines")
    folder = create_run_folder(spark, "race-totals")
    engagement.start_race_totals(lines, folder).awaitTermination()
    return engagement.race_totals(spark, folder).read()


def telemetry_split_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the telemetry stream, quarantining invalid lines, and return the rows of both outputs."""
    lines = stream_table(spark, tables_dir, "telemetry_lines")
    folder = create_run_folder(spark, "telemetry-live")
    telemetry.start_split(
        lines, folder, FolderTopicSink(f"{folder}/topics")
    ).awaitTermination()
    return telemetry.get_streaming_split(folder).overview(spark)


def telemetry_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the valid telemetry lines, then store and return their vehicle records."""
    lines = stream_table(spark, tables_dir, "telemetry_lines")
    folder = create_run_folder(spark, "telemetry-distinct")
    telemetry.start_dedup(lines, folder).awaitTermination()
    return telemetry.read_deduplicated_vehicles(spark, folder).selectExpr(
        "Vehicle_ID AS vehicle_id",
        "Timestamp AS timestamp_text",
        "GPS_Coordinates.Latitude AS latitude",
        "GPS_Coordinates.Longitude AS longitude",
        "Engine_RPM AS engine_rpm",
        "Odometer_km AS odometer_km",
    )


def telemetry_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return alerts for vehicles that report a warning light in three records within ten minutes."""
    records = stream_table(spark, tables_dir, "telemetry_records")
    folder = create_run_folder(spark, "alerts")
    telemetry.start_alerts(records, folder).awaitTermination()
    return telemetry.read_alerts(spark, folder)


def notification_consume_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the notification topics into a typed, deduplicated event table and return it."""
    messages = stream_table(spark, tables_dir, "notifications")
    folder = create_run_folder(spark, "events")
    notifications.start_consumer(messages, folder).awaitTermination()
    return notifications.read_events(spark, folder)


def load_test_telemetry_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate one load-test record per streamed row of ``telemetry_records`` and return the written lines."""
    ticks = stream_table(spark, tables_dir, "telemetry_records")
    folder = create_run_folder(spark, "load-test-live")
    synthetic.start_feed(
        ticks, folder, FileDestination(f"{folder}/lines")
    ).awaitTermination()
    return read_generated(spark, f"{folder}/lines")
