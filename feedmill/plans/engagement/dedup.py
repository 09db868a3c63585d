"""Deduplicate engagement records by fan, race and event time to handle repeated lines and resent files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from feedmill.plans.engagement.load import CODEC
from feedmill.plans.engagement.records import COLUMN_NAMES, EPOCH_FIELD
from feedmill.schemas.engagement import ENGAGEMENT
from feedmill.sinks.datasets import write_avro
from feedmill.workspace import stage_table

_VALUES_STRUCT_EXPR = "struct(country, device_type, seconds_watched, prediction_clicked, merchandising_clicked)"


def get_earliest_records(records: DataFrame) -> DataFrame:
    """Return the first record received for each key, with its ``copy_count`` and a ``conflicting`` flag.

    Duplicates conflict if and only if their minimum and maximum values differ, so one aggregation is
    enough, and partial aggregation reduces a large group to one row per task before the shuffle.
    """
    groups = records.groupBy("fan_id", "race_id", "event_time").agg(
        expr(
            f"min(struct(received_at, line_id, timestamp_text, {_VALUES_STRUCT_EXPR} AS sent)) AS survivor"
        ),
        count("*").alias("copy_count"),
        expr(
            f"min({_VALUES_STRUCT_EXPR}) != max({_VALUES_STRUCT_EXPR}) AS conflicting"
        ),
    )
    return groups.select(
        "fan_id",
        "race_id",
        "event_time",
        "survivor.line_id",
        "survivor.timestamp_text",
        "survivor.sent.*",
        "copy_count",
        "conflicting",
    )


def deduplicate(records: DataFrame, output: str) -> DataFrame:
    """Overwrite the Avro dataset at ``output`` with the deduplicated records, and return them with their counts."""
    deduped_df = stage_table(get_earliest_records(records), "survivors")
    columns = {**COLUMN_NAMES, EPOCH_FIELD: "event_time"}
    write_avro(
        deduped_df.selectExpr(*(f"{name} AS {key}" for key, name in columns.items())),
        output,
        ENGAGEMENT,
        CODEC,
    )
    return deduped_df
