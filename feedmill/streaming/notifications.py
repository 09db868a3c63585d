"""Consume the notification topics into a single typed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedmill.messages import read_messages
from feedmill.sinks.datasets import write_parquet
from feedmill.sources.datasets import read_parquet
from feedmill.streaming.batches import deduplicate_stream, for_each_batch
from feedmill.workspace import cached

_MESSAGE_KEY_COLUMNS = ("topic", "partition_no", "msg_offset")
_MESSAGE_METADATA_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, sent_at timestamp"
)


def start_consumer(
    messages: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each message to the event table exactly once, and quarantine the raw values of invalid messages.

    Messages are deduplicated by topic, partition and offset. Equal values at different offsets are distinct events.
    """
    events = read_messages(messages).selectExpr(
        *_MESSAGE_KEY_COLUMNS,
        "sent_at",
        "kind",
        "CASE kind WHEN 'file' THEN file_path WHEN 'completion' THEN location END AS target_path",
        "if(kind = 'completion', data_entity, NULL) AS data_entity",
        "if(kind = 'invalid', msg_value, NULL) AS msg_value",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            write_parquet(
                cached_df.drop("msg_value"), f"{folder}/events/batch={batch_id}"
            )
            invalid_df = cached_df.filter("kind = 'invalid'").select(
                *_MESSAGE_KEY_COLUMNS, "sent_at", "msg_value"
            )
            write_parquet(invalid_df, f"{folder}/quarantine/batch={batch_id}")

    return for_each_batch(
        deduplicate_stream(events, _MESSAGE_KEY_COLUMNS), folder, write_batch, every
    )


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    schema = f"{_MESSAGE_METADATA_SCHEMA}, kind string, target_path string, data_entity string"
    return read_parquet(spark, f"{folder}/events", schema).drop("batch")


def read_invalid_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(
        spark, f"{folder}/quarantine", f"{_MESSAGE_METADATA_SCHEMA}, msg_value string"
    ).drop("batch")
