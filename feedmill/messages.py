"""Build and parse the notification messages that jobs publish about their output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from feedmill.functions.times import as_utc
from feedmill.operators.json_decode import decode_json
from feedmill.schemas import Field, record

# Topic names and constant field values for the two message types.
COMPLETION_TOPIC = "data_notifications"
VEHICLE_TOPIC = "telemetry_streaming"
IMPLEMENT_TOPIC = "telemetry_batch"
RECORD_TOPIC = "systemd_logs"
FILE_GENERATED = "file_generated"
PROCESSING_COMPLETED = "data_processing_completed"
SUCCESS = "success"
ANNOUNCEMENT_TOPICS = (VEHICLE_TOPIC, IMPLEMENT_TOPIC, COMPLETION_TOPIC)

# The name of each job and the data entities it writes.
ENGAGEMENT_JOB = "fan_engagement_etl"
ENGAGEMENT_ENTITY = "FanEngagement"
TELEMETRY_JOB = "telemetry_split"
VEHICLE_ENTITY = "VehicleTelemetry"
IMPLEMENT_ENTITY = "Sensors"

FILE_MEMBERS = ("event", "file_path", "generated_at")
COMPLETION_MEMBERS = (
    "event_type",
    "data_entity",
    "status",
    "location",
    "processed_at",
    "source_system",
)

_ANY_MESSAGE = record(
    "Message",
    *(
        Field(key, "string", nullable=True)
        for key in (*FILE_MEMBERS, *COMPLETION_MEMBERS)
    ),
)


def build_file_messages(
    files: DataFrame, generated_at: datetime | None = None
) -> DataFrame:
    """Build a ``file_generated`` message with a random key for each ``file_path``, on the row's ``topic``."""
    constants = {
        "event": lit(FILE_GENERATED),
        "generated_at": lit(as_utc(generated_at).isoformat()),
    }
    return files.withColumns(constants).selectExpr(
        "topic",
        "uuid() AS msg_key",
        f"to_json(struct({', '.join(FILE_MEMBERS)})) AS msg_value",
    )


def build_completion_messages(
    datasets: DataFrame, topic: str = COMPLETION_TOPIC
) -> DataFrame:
    """Add a completion message with a null key to each completed dataset's row.

    ``datasets`` has the string columns ``data_entity``, ``location``, ``processed_at`` and ``source_system``.
    """
    constants = {
        "topic": lit(topic),
        "event_type": lit(PROCESSING_COMPLETED),
        "status": lit(SUCCESS),
    }
    return datasets.withColumns(constants).selectExpr(
        *datasets.columns,
        "topic",
        "string(NULL) AS msg_key",
        f"to_json(struct({', '.join(COMPLETION_MEMBERS)})) AS msg_value",
    )


def build_keyed_messages(lines: DataFrame, topic: str = RECORD_TOPIC) -> DataFrame:
    """Build one message per ``line``. Random keys distribute the messages evenly across the topic's partitions."""
    return lines.select(
        lit(topic).alias("topic"), expr("uuid() AS msg_key"), expr("line AS msg_value")
    )


def read_messages(messages: DataFrame) -> DataFrame:
    """Parse ``msg_value``, adding ``kind`` and the fields of both message types. Non-string values become null.

    ``kind`` is ``file``, ``completion`` or ``invalid``, based only on ``msg_value`` and not on the topic.
    """
    kind_expr = f"""CASE
        WHEN record.event = '{FILE_GENERATED}' AND record.file_path IS NOT NULL THEN 'file'
        WHEN record.event_type = '{PROCESSING_COMPLETED}' AND record.location IS NOT NULL THEN 'completion'
        ELSE 'invalid'
    END"""
    decoded_df = decode_json(messages, _ANY_MESSAGE, column="msg_value")
    return decoded_df.selectExpr(*messages.columns, "record.*", f"{kind_expr} AS kind")
