"""Reconcile output files in storage with the notifications sent for them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, expr, when

from feedmill import messages
from feedmill.functions.json_values import may_contain_word
from feedmill.functions.times import parse_wall_clock, format_utc_timestamp
from feedmill.operators.columns import with_columns_evaluated_once
from feedmill.plans.outputs.listing import check_dataset_completeness, with_entity
from feedmill.workspace import cut_lineage

_IS_TELEMETRY = (
    f"data_entity IN ('{messages.VEHICLE_ENTITY}', '{messages.IMPLEMENT_ENTITY}')"
)


def build_missing_file_messages(
    files_df: DataFrame, notifications_df: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Build a message for each telemetry shard with no notification, e.g. after a run stopped before publishing."""
    notified_df = (
        _parse_file_notifications(notifications_df)
        .select("file_path")
        .distinct()
        .hint("merge")
    )
    pending_df = (
        with_entity(files_df)
        .filter(_IS_TELEMETRY)
        .join(notified_df, "file_path", "left_anti")
    )
    topic_expr = f"if(data_entity = '{messages.VEHICLE_ENTITY}', '{messages.VEHICLE_TOPIC}', '{messages.IMPLEMENT_TOPIC}')"
    return messages.build_file_messages(
        pending_df.selectExpr("file_path", f"{topic_expr} AS topic"), clock
    )


def build_dataset_completion_messages(files_df: DataFrame) -> DataFrame:
    """Return one row per complete dataset with its ``file_count``, ``total_bytes`` and completion message."""
    is_engagement = col("data_entity") == messages.ENGAGEMENT_ENTITY
    complete_df = (
        check_dataset_completeness(files_df)
        .filter("problem IS NULL")
        .select(
            expr("dataset AS location"),
            "data_entity",
            expr("shard_count AS file_count"),
            "total_bytes",
            format_utc_timestamp(col("modified_at")).alias("processed_at"),
            when(is_engagement, messages.ENGAGEMENT_JOB)
            .otherwise(messages.TELEMETRY_JOB)
            .alias("source_system"),
        )
    )
    return messages.build_completion_messages(complete_df)


def audit_file_notifications(
    files_df: DataFrame, notifications_df: DataFrame
) -> DataFrame:
    """Return the ``status`` and first-notification delay for each telemetry shard and each notified path.

    The status is ``no_file``, ``unannounced``, ``repeated`` or ``ok``.
    """
    notification_stats_df = (
        _parse_file_notifications(notifications_df)
        .select("file_path", "topic", "partition_no", "msg_offset", "sent_at")
        .distinct()
        .groupBy("file_path")
        .agg(count("*").alias("sent"), F.min("sent_at").alias("first_sent"))
    )
    return (
        with_entity(files_df)
        .join(notification_stats_df, "file_path", "full")
        .filter(f"{_IS_TELEMETRY} OR sent IS NOT NULL")
        .selectExpr(
            "file_path",
            """CASE WHEN modified_at IS NULL THEN 'no_file' WHEN sent IS NULL THEN 'unannounced'
                    WHEN sent > 1 THEN 'repeated' ELSE 'ok' END AS status""",
            "coalesce(sent, 0) AS message_count",
            "floor((unix_micros(first_sent) - unix_micros(modified_at)) / 1e6) AS delay_seconds",
        )
    )


def missed_days(notifications_df: DataFrame) -> DataFrame:
    """Return the date ranges in which a location's daily engagement load reported no success.

    A location is expected to report daily from its first success through the latest success across all
    locations. Messages are deduplicated first, so each window partition holds at most one row per day.
    """
    successes_df = _parse_messages_with_keyword(
        notifications_df, messages.PROCESSING_COMPLETED
    ).filter(
        f"""event_type = '{messages.PROCESSING_COMPLETED}' AND data_entity = '{messages.ENGAGEMENT_ENTITY}'
            AND status = '{messages.SUCCESS}' AND location IS NOT NULL"""
    )
    with_day_df = with_columns_evaluated_once(
        successes_df, day=parse_wall_clock(col("processed_at")).cast("date")
    )
    success_days_df = cut_lineage(
        with_day_df.filter("day IS NOT NULL").select("location", "day").distinct()
    )
    day_before_next_success = expr(
        "date_sub(lead(day) OVER (PARTITION BY location ORDER BY day), 1)"
    )
    return (
        success_days_df.select(
            "location",
            date_add("day", 1).alias("gap_start"),
            coalesce(
                day_before_next_success, success_days_df.agg(F.max("day")).scalar()
            ).alias("gap_end"),
        )
        .withColumn("missed_days", expr("datediff(gap_end, gap_start) + 1"))
        .filter("missed_days > 0")
    )


def _parse_file_notifications(notifications_df: DataFrame) -> DataFrame:
    return _parse_messages_with_keyword(
        notifications_df, messages.FILE_GENERATED
    ).filter("kind = 'file'")


def _parse_messages_with_keyword(
    notifications_df: DataFrame, keyword: str
) -> DataFrame:
    return messages.read_messages(
        notifications_df.filter(may_contain_word("msg_value", keyword))
    )
