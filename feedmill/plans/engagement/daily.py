"""Scheduler entry point for the daily engagement job: run a full reload, then publish a completion message."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedmill.functions.times import as_utc
from feedmill.messages import (
    COMPLETION_TOPIC,
    ENGAGEMENT_ENTITY,
    ENGAGEMENT_JOB,
    build_completion_messages,
)
from feedmill.plans.engagement.load import EngagementLoad
from feedmill.sinks.topics import TopicSink

_log = logging.getLogger(__name__)


def run_daily(
    spark: SparkSession,
    read_input: Callable[[], DataFrame],
    load: EngagementLoad,
    sink: TopicSink,
    topic: str = COMPLETION_TOPIC,
    clock: datetime | None = None,
    retries: int = 1,
    retry_delay: timedelta = timedelta(minutes=5),
) -> None:
    """Reload the lines from ``read_input()``, and send one completion message after the load succeeds.

    Each step is retried independently. The input is re-read on every attempt to pick up
    late-arriving files. If the load exhausts its retries, no message is sent.
    """

    def with_retries(step: Callable[[], None]) -> None:
        for _ in range(retries):
            try:
                return step()
            except Exception:
                _log.warning(
                    "A step of the daily load failed; retrying in %s.",
                    retry_delay,
                    exc_info=True,
                )
                time.sleep(retry_delay.total_seconds())
        return step()

    with_retries(lambda: load.load(read_input()))
    with_retries(
        lambda: sink.send(
            build_completion_message(spark, load.dataset(spark).path, clock, topic)
        )
    )


def build_completion_message(
    spark: SparkSession,
    location: str,
    clock: datetime | None = None,
    topic: str = COMPLETION_TOPIC,
) -> DataFrame:
    """Build the message signalling that the engagement data at ``location`` is ready."""
    dataset = spark.range(1, numPartitions=1).select(
        lit(ENGAGEMENT_ENTITY).alias("data_entity"),
        lit(location).alias("location"),
        lit(f"{as_utc(clock):%Y-%m-%d %H:%M:%S}").alias("processed_at"),
        lit(ENGAGEMENT_JOB).alias("source_system"),
    )
    return build_completion_messages(dataset, topic)
