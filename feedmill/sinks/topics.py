"""Sinks that publish messages to Kafka topics or to a directory that emulates a broker.

A message DataFrame has the string columns ``topic``, ``msg_key`` and ``msg_value``. Executors send
them as UTF-8. ``send`` blocks until every message is delivered and raises if any delivery fails.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from feedmill.messages import ANNOUNCEMENT_TOPICS
from feedmill.sinks.datasets import write_parquet
from feedmill.sources.datasets import read_parquet
from feedmill.storage import Storage, escape_glob, require_path

_KAFKA_SCHEME = "kafka://"
_KAFKA_MESSAGE_SCHEMA = "topic string, key binary, value binary"
_DECODED_MESSAGE_EXPRS = (
    "topic",
    "cast(key AS string) AS msg_key",
    "cast(value AS string) AS msg_value",
)


class TopicSink(Protocol):
    def send(self, messages: DataFrame, delivery: str | None = None) -> None:
        """Publish ``messages``. Sinks that support deduplication use ``delivery`` as an idempotency key."""

    def received(self, spark: SparkSession) -> DataFrame:
        """Return the messages sent so far, including at least the file and dataset announcements."""

    def follow(
        self, spark: SparkSession, topics: Sequence[str] = ANNOUNCEMENT_TOPICS
    ) -> DataFrame:
        """Return a streaming DataFrame of the messages in ``topics``, starting from the earliest."""


def open_topic_sink(address: str) -> TopicSink:
    """Return a Kafka sink for ``kafka://host:port[,host:port]``, or a file-based sink for any other address."""
    address = require_path(address, "broker address")
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopicSink(address.removeprefix(_KAFKA_SCHEME))
    return FolderTopicSink(address)


def to_kafka_columns(messages: DataFrame) -> DataFrame:
    """Convert ``messages`` to the schema expected by Spark's Kafka sink."""
    return messages.selectExpr(
        "topic", "cast(msg_key AS binary) AS key", "cast(msg_value AS binary) AS value"
    )


@dataclass(frozen=True)
class KafkaTopicSink:
    """Topic sink backed by Spark's Kafka connector package, with at-least-once delivery."""

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def send(self, messages: DataFrame, delivery: str | None = None) -> None:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": "all",
            **self.options,
        }
        to_kafka_columns(messages).write.save(format="kafka", **options)

    def received(self, spark: SparkSession) -> DataFrame:
        return self._read(spark.read, ANNOUNCEMENT_TOPICS)

    def follow(
        self, spark: SparkSession, topics: Sequence[str] = ANNOUNCEMENT_TOPICS
    ) -> DataFrame:
        return self._read(spark.readStream, topics)

    def _read(
        self, reader: DataFrameReader | DataStreamReader, topics: Sequence[str]
    ) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "startingOffsets": "earliest",
            **self.options,
        }
        return reader.load(
            format="kafka", subscribe=",".join(topics), **options
        ).selectExpr(
            *_DECODED_MESSAGE_EXPRS,
            "partition AS partition_no",
            "offset AS msg_offset",
            "timestamp AS sent_at",
        )


@dataclass(frozen=True)
class FolderTopicSink:
    """Topic sink that emulates a broker by writing messages to a directory of Parquet files."""

    folder: str

    def send(self, messages: DataFrame, delivery: str | None = None) -> None:
        delivery_id = (
            uuid.uuid5(uuid.NAMESPACE_URL, delivery) if delivery else uuid.uuid4()
        )
        write_parquet(
            to_kafka_columns(messages), f"{self.folder}/delivery={delivery_id}"
        )

    def received(self, spark: SparkSession) -> DataFrame:
        paths = [self.folder] if Storage(spark).exists(self.folder) else []
        return read_parquet(
            spark, paths, f"{_KAFKA_MESSAGE_SCHEMA}, delivery string"
        ).selectExpr(*_DECODED_MESSAGE_EXPRS)

    def follow(
        self, spark: SparkSession, topics: Sequence[str] = ANNOUNCEMENT_TOPICS
    ) -> DataFrame:
        messages = spark.readStream.schema(_KAFKA_MESSAGE_SCHEMA).parquet(
            f"{escape_glob(self.folder)}/delivery=*"
        )
        return messages.filter(messages["topic"].isin(*topics)).selectExpr(
            *_DECODED_MESSAGE_EXPRS
        )
