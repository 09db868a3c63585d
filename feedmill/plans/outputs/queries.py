"""Output audit queries over the ``output_files``, ``notifications`` and ``notification_archive`` tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedmill.messages import read_messages
from feedmill.plans.outputs import announcements, listing
from feedmill.plans.outputs.offsets import find_offset_gaps
from feedmill.plans.outputs.retention import find_removable_files
from feedmill.sinks.topics import FolderTopicSink
from feedmill.sources.tables import read_repartitioned, read_table
from feedmill.workspace import cut_lineage, create_run_folder


def file_events(
    spark: SparkSession, tables_dir: str, clock: datetime = datetime(2024, 5, 6)
) -> DataFrame:
    """Publish a notification for every telemetry shard that has none yet, and return the messages sent."""
    topic_sink = FolderTopicSink(create_run_folder(spark, "topics"))
    topic_sink.send(
        announcements.build_missing_file_messages(
            _read_output_files(spark, tables_dir),
            _read_notifications(spark, tables_dir),
            clock,
        )
    )
    sent_df = read_messages(topic_sink.received(spark))
    return sent_df.select(
        "file_path", "topic", "event", "generated_at", "msg_key", "msg_value"
    )


def completion_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a completion message for every complete dataset, and return each with its totals."""
    completions_df = cut_lineage(
        announcements.build_dataset_completion_messages(
            _read_output_files(spark, tables_dir)
        )
    )
    FolderTopicSink(create_run_folder(spark, "topics")).send(completions_df)
    return completions_df.drop("msg_key")


def incomplete_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return datasets left incomplete by interrupted or overlapping runs, with their missing shard numbers."""
    incomplete_df = listing.check_dataset_completeness(
        _read_output_files(spark, tables_dir)
    ).filter("problem IS NOT NULL")
    return incomplete_df.select(
        "dataset",
        "data_entity",
        "problem",
        "shard_count",
        "expected_count",
        "missing_numbers",
    )


def announcement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each telemetry file has zero, one or multiple notifications, and flag those for missing files."""
    return announcements.audit_file_notifications(
        _read_output_files(spark, tables_dir), _read_notifications(spark, tables_dir)
    )


def missed_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the date ranges in which a location's daily engagement load reported no success."""
    return announcements.missed_days(_read_notifications(spark, tables_dir))


def codec_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise output sizes by format and codec across all previous conversions."""
    return listing.summarise_codec_sizes(_read_output_files(spark, tables_dir))


def output_retention_plan(
    spark: SparkSession, tables_dir: str, cutoff: datetime = datetime(2024, 4, 22)
) -> DataFrame:
    """List files from previous runs that can be deleted, always retaining each folder's latest complete output."""
    return find_removable_files(_read_output_files(spark, tables_dir), cutoff)


def notification_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the offset gaps in each archived topic partition, which indicate lost messages."""
    return find_offset_gaps(read_table(spark, tables_dir, "notification_archive"))


def _read_output_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "output_files")


def _read_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_repartitioned(spark, tables_dir, "notifications")
