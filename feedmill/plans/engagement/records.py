"""Parse and validate engagement lines. All transformations also support streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, unix_millis

from feedmill.functions.sql_text import quote_name
from feedmill.functions.times import (
    clock_state,
    parse_local_timestamp,
    parse_wall_clock,
    to_instant,
)
from feedmill.operators.columns import with_columns_evaluated_once
from feedmill.operators.json_decode import SCHEMA_VIOLATION, decode_json
from feedmill.schemas import Field, Schema
from feedmill.schemas.engagement import ENGAGEMENT

EPOCH_FIELD = "Timestamp_unix"
BAD_TIMESTAMP = "timestamp"

# Maps schema field names to report column names.
COLUMN_NAMES = {
    "FanID": "fan_id",
    "RaceID": "race_id",
    "Timestamp": "timestamp_text",
    EPOCH_FIELD: "timestamp_unix",
    "ViewerLocationCountry": "country",
    "DeviceType": "device_type",
    "EngagementMetric_secondswatched": "seconds_watched",
    "PredictionClicked": "prediction_clicked",
    "MerchandisingClicked": "merchandising_clicked",
}


def validate_lines(
    lines: DataFrame, schema: Schema = ENGAGEMENT, zone: str = "UTC"
) -> DataFrame:
    """Add ``record``, its ``event_time`` parsed in ``zone``, and a rejection ``reason`` for invalid lines.

    ``reason`` is the first failed check among ``malformed``, ``not_object``, ``timestamp`` and
    ``schema``. For schema violations, ``bad_fields`` lists the invalid fields.
    """
    decoded_df = decode_json(lines, schema.without(EPOCH_FIELD))
    parsed_df = with_columns_evaluated_once(
        decoded_df, event_time=parse_local_timestamp(col("record.Timestamp"), zone)
    )
    return parsed_df.selectExpr(
        *map(quote_name, lines.columns),
        "record",
        "event_time",
        f"if(record IS NOT NULL AND event_time IS NULL, '{BAD_TIMESTAMP}', problem) AS reason",
        f"if(problem = '{SCHEMA_VIOLATION}' AND event_time IS NOT NULL, bad_fields, array()) AS bad_fields",
    )


def stored_columns(schema: Schema = ENGAGEMENT) -> list[Column]:
    """Return the output columns for ``schema``, to select from a DataFrame with ``record`` and ``event_time``."""

    def build_column(field: Field) -> Column:
        if field.name != EPOCH_FIELD:
            return expr(f"record.{quote_name(field.name)}")
        return unix_millis("event_time") if field.kind == "long" else col("event_time")

    return [build_column(field).alias(field.name) for field in schema.members]


def kept_records(lines: DataFrame) -> DataFrame:
    """Return the valid records with their passthrough columns, ``event_time``, and fields renamed for reports."""
    field_exprs = (
        f"record.{key} AS {name}"
        for key, name in COLUMN_NAMES.items()
        if key != EPOCH_FIELD
    )
    passthrough_cols = (quote_name(name) for name in lines.columns if name != "line")
    return (
        validate_lines(lines)
        .filter("reason IS NULL")
        .selectExpr(*passthrough_cols, "event_time", *field_exprs)
    )


def select_report_columns(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select stored fields under their report column names, with ``timestamp_unix`` in epoch milliseconds."""
    field_exprs = {
        key: f"unix_millis({key})" if key == EPOCH_FIELD else key
        for key in COLUMN_NAMES
    }
    return df.selectExpr(
        *passthrough_cols,
        *(f"{field_exprs[key]} AS {name}" for key, name in COLUMN_NAMES.items()),
    )


def convert_local_times_to_epoch(lines: DataFrame, zone: str) -> DataFrame:
    """Convert each parseable ``Timestamp`` in ``zone`` to epoch milliseconds, flagging DST gaps and overlaps."""
    decoded_df = decode_json(
        lines, ENGAGEMENT.without(EPOCH_FIELD), ENGAGEMENT.pick("Timestamp")
    )
    parsed_df = with_columns_evaluated_once(
        decoded_df, wall_clock=parse_wall_clock(col("record.Timestamp"))
    )
    wall_clock = col("wall_clock")
    return parsed_df.filter(wall_clock.isNotNull()).select(
        "line_id",
        expr("record.Timestamp AS timestamp_text"),
        wall_clock,
        unix_millis(to_instant(wall_clock, zone)).alias("timestamp_unix"),
        clock_state(wall_clock, zone).alias("clock_state"),
    )
