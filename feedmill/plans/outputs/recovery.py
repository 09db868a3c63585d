"""Recover runs that stopped after writing their shards but before publishing notifications."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.json_values import may_contain_word
from feedmill.messages import PROCESSING_COMPLETED, SUCCESS, read_messages
from feedmill.plans.outputs.announcements import (
    build_dataset_completion_messages,
    build_missing_file_messages,
)
from feedmill.plans.outputs.listing import check_dataset_completeness
from feedmill.sinks.topics import TopicSink
from feedmill.sources.listing import list_inputs
from feedmill.storage import escape_glob, require_path
from feedmill.workspace import cut_lineage


@dataclass(frozen=True)
class RecoveryResult:
    """The listed ``files``, the messages that were ``sent``, and the ``incomplete`` datasets, which need a rerun."""

    files: DataFrame
    sent: DataFrame
    incomplete: DataFrame


def recover_stopped_runs(
    spark: SparkSession,
    folder: str,
    notifications_df: DataFrame,
    topic_sink: TopicSink,
    clock: datetime | None = None,
) -> RecoveryResult:
    """Publish the missing file messages, then the missing completion messages, for the shards under ``folder``.

    No files are modified. A completion message only counts if it is at least as recent as the dataset's
    shards, so a stale message does not suppress the notification for a reload.
    """
    files_df = list_inputs(
        spark, escape_glob(require_path(folder, "output folder"))
    ).filter("NOT is_hidden")
    latest_completions_df = (
        read_messages(
            notifications_df.select("msg_value").filter(
                may_contain_word("msg_value", PROCESSING_COMPLETED)
            )
        )
        .filter(f"kind = 'completion' AND status = '{SUCCESS}'")
        .groupBy("location")
        .agg(F.max("processed_at").alias("announced_at"))
    )
    complete_df = build_dataset_completion_messages(files_df).join(
        latest_completions_df.hint("merge"), "location", "left"
    )
    file_messages_df = cut_lineage(
        build_missing_file_messages(files_df, notifications_df, clock)
    )
    completion_messages_df = cut_lineage(
        complete_df.filter("(announced_at >= processed_at) IS NOT TRUE").select(
            *file_messages_df.columns
        )
    )
    for messages_df in (file_messages_df, completion_messages_df):
        if not messages_df.isEmpty():
            topic_sink.send(messages_df)
    return RecoveryResult(
        files_df,
        file_messages_df.union(completion_messages_df),
        check_dataset_completeness(files_df).filter("problem IS NOT NULL"),
    )
