"""Per-vehicle state, usage and fault metrics.

Many units share the default ID, so the data can be heavily skewed by vehicle. These transformations
avoid shuffling all of a vehicle's records to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by

from feedmill.functions.sql_text import finite_or_null
from feedmill.functions.times import parse_feed_timestamp, utc_date
from feedmill.operators.columns import with_columns_evaluated_once
from feedmill.operators.merged_table import MergedTable
from feedmill.operators.ordering import find_consecutive_runs
from feedmill.plans.telemetry.lines import ERROR_CODE, KEY_FIELDS, parse_valid_records

# Time bucket size for computing usage, as a multiple of the maximum gap between two readings.
_MAX_PAUSES_PER_TIME_BUCKET = 24


class VehicleStates:
    """A persisted table of each vehicle's latest state that handles late and out-of-order data."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(
            spark, path, ["vehicle_id"], {"reading": "max", "diagnosis": "max"}
        )

    def merge(self, batch_id: str | int, lines: DataFrame) -> None:
        """Upsert vehicle states from a batch. A line without diagnostics leaves the error code unchanged."""
        records = parse_valid_records(
            lines,
            *KEY_FIELDS,
            "GPS_Coordinates",
            "Fuel_Level_Percentage",
            "Odometer_km",
            ERROR_CODE,
        )
        timestamped = with_columns_evaluated_once(
            records, event_time=parse_feed_timestamp(col("Timestamp"))
        ).filter("event_time IS NOT NULL")
        states = timestamped.selectExpr(
            "Vehicle_ID AS vehicle_id",
            "struct(event_time, line_id, GPS_Coordinates.*, Fuel_Level_Percentage, Odometer_km) AS reading",
            f"if(Diagnostic_Data IS NULL, NULL, struct(event_time, line_id, {ERROR_CODE})) AS diagnosis",
        )
        self._table.merge(batch_id, states)

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            "vehicle_id",
            "reading.line_id",
            "reading.event_time",
            "reading.Latitude AS latitude",
            "reading.Longitude AS longitude",
            "reading.Fuel_Level_Percentage AS fuel_level_percentage",
            "reading.Odometer_km AS odometer_km",
            "diagnosis.event_time AS diagnosed_at",
            "diagnosis.Error_Code AS error_code",
        )


def deduplicate_records(records: DataFrame, *expressions: str) -> DataFrame:
    """Select ``record_id`` and ``expressions`` and drop duplicates. Rows with the same ID are assumed identical."""
    return records.selectExpr("record_id", *expressions).distinct()


def compute_daily_usage(records: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Aggregate working time, distance, fuel and implement usage per vehicle and UTC day.

    A record's duration is the gap to the vehicle's next record, or zero if that gap exceeds
    ``max_gap_seconds``. This bounds the lookahead, so the window is partitioned by time bucket, with
    the rows at the start of each bucket replicated into the previous one. Among records that share a
    timestamp, only the last has a duration, so they are aggregated first.
    """
    readings = deduplicate_records(
        records.filter("vehicle_id IS NOT NULL AND recorded_at IS NOT NULL"),
        "vehicle_id",
        "recorded_at",
        "implement IS NOT NULL AS has_implement",
        f"coalesce({finite_or_null('speed_km_h')}, 0) AS speed",
        f"coalesce({finite_or_null('fuel_consumption_rate_l_hr')}, 0) AS fuel_rate",
    )
    per_timestamp = readings.groupBy("vehicle_id", "recorded_at").agg(
        count("*").alias("readings"),
        *(
            max_by(name, "record_id").alias(name)
            for name in ("has_implement", "speed", "fuel_rate")
        ),
    )
    bucket_seconds = _MAX_PAUSES_PER_TIME_BUCKET * max_gap_seconds
    current_bucket = f"floor(unix_seconds(recorded_at) / {bucket_seconds})"
    first_bucket = (
        f"floor((unix_seconds(recorded_at) - {max_gap_seconds}) / {bucket_seconds})"
    )
    next_timestamp = (
        "lead(recorded_at) OVER (PARTITION BY vehicle_id, stretch ORDER BY recorded_at)"
    )
    return (
        per_timestamp.selectExpr(
            "*", f"explode(sequence({first_bucket}, {current_bucket})) AS stretch"
        )
        .selectExpr(
            "*",
            f"(unix_micros({next_timestamp}) - unix_micros(recorded_at)) / 1e6 AS pause",
        )
        .filter(f"stretch = {current_bucket}")
        .selectExpr("*", f"if(pause <= {max_gap_seconds}, pause, 0) AS seconds")
        .groupBy("vehicle_id", utc_date(col("recorded_at")).alias("usage_date"))
        .agg(
            F.sum("readings").alias("reading_count"),
            F.sum("seconds").alias("working_seconds"),
            expr("sum(if(has_implement, seconds, 0)) AS implement_seconds"),
            expr("sum(speed * (seconds / 3600)) AS distance_km"),
            expr("sum(fuel_rate * (seconds / 3600)) AS fuel_litres"),
        )
    )


def find_fault_episodes(records: DataFrame) -> DataFrame:
    """Find each vehicle's runs of consecutive diagnostic records with the same error code, and when each cleared."""
    diagnostics = deduplicate_records(
        records.filter(
            "vehicle_id IS NOT NULL AND recorded_at IS NOT NULL AND diagnostic_data IS NOT NULL"
        ),
        "vehicle_id",
        "recorded_at",
        "diagnostic_data.error_code",
    )
    runs = find_consecutive_runs(
        diagnostics, "vehicle_id", ["recorded_at", "record_id"], "error_code"
    )
    return runs.filter("error_code IS NOT NULL").selectExpr(
        "first.record_id AS first_record_id",
        "vehicle_id",
        "error_code",
        "first.recorded_at AS started_at",
        "last.recorded_at AS last_seen_at",
        "row_count AS reading_count",
        "next.recorded_at AS cleared_at",
    )


def estimate_daily_sensor_quantiles(
    records: DataFrame, sensors: tuple[str, ...], accuracy: int = 1000
) -> DataFrame:
    """Compute the exact count, min and max and the approximate p05, p50 and p95 per UTC day and sensor.

    Only finite values are included. The relative rank error is at most ``1 / accuracy``.
    """
    values = deduplicate_records(
        records.filter("recorded_at IS NOT NULL"),
        "recorded_at",
        *(f"{finite_or_null(f'double({s})')} AS {s}" for s in sensors),
    )
    summaries = ", ".join(
        f"""struct('{name}' AS sensor, count({name}) AS value_count, min({name}) AS min_value, max({name}) AS max_value,
            percentile_approx({name}, array(0.05, 0.5, 0.95), {accuracy}) AS quantiles)"""
        for name in sensors
    )
    return (
        values.groupBy(utc_date(col("recorded_at")).alias("reading_date"))
        .agg(expr(f"array({summaries}) AS summaries"))
        .selectExpr("reading_date", "inline(summaries)")
        .filter("value_count > 0")
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p05",
            "quantiles[1] AS p50",
            "quantiles[2] AS p95",
        )
    )
