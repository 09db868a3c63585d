"""Streaming telemetry jobs: output splitting, deduplication of redelivered lines, and alerting."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode
from pyspark.sql.streaming import StreamingQuery

from feedmill.functions.sql_text import matching_labels
from feedmill.functions.times import period_start
from feedmill.operators.merged_table import MergedTable
from feedmill.plans.telemetry.lines import parse_valid_records
from feedmill.plans.telemetry.split import VEHICLE_CODEC, TelemetrySplit
from feedmill.schemas import Schema
from feedmill.schemas.telemetry import VEHICLE
from feedmill.sinks.datasets import write_avro
from feedmill.sinks.topics import TopicSink
from feedmill.sources.datasets import read_avro
from feedmill.streaming.batches import deduplicate_stream, for_each_batch
from feedmill.workspace import cached

_WARNING_LIGHTS = ("checkenginelight", "lowoilpressure")


def get_streaming_split(
    output_dir: str, vehicle_schema: Schema = VEHICLE
) -> TelemetrySplit:
    """Return the ``TelemetrySplit`` for reading the outputs of :func:`start_split`."""
    return TelemetrySplit(output_dir, "live", vehicle_schema)


def start_split(
    lines_df: DataFrame,
    output_dir: str,
    topics: TopicSink,
    vehicle_schema: Schema = VEHICLE,
    every: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch to both outputs, quarantine individual invalid lines, then publish file notifications."""
    base_split = get_streaming_split(output_dir, vehicle_schema)

    def split_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_split = replace(base_split, batch=f"batch={batch_id}")
        batch_split.run(batch_df, topics, whole_files=False)

    return for_each_batch(lines_df, output_dir, split_batch, every)


def read_deduplicated_vehicles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the vehicle records written by :func:`start_dedup`."""
    return read_avro(spark, f"{output_dir}/vehicles", VEHICLE)


def start_dedup(
    lines_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append one vehicle record per distinct valid line, dropping duplicates no matter how late they arrive.

    The deduplication key is the line's SHA-256 digest, which is kept in the state store.
    """
    hashed_df = lines_df.selectExpr("unhex(sha2(line, 256)) AS digest", "line")
    deduplicated_df = deduplicate_stream(
        parse_valid_records(hashed_df, *(field.name for field in VEHICLE.members)),
        ["digest"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_avro(
            batch_df, f"{output_dir}/vehicles/batch={batch_id}", VEHICLE, VEHICLE_CODEC
        )

    return for_each_batch(
        deduplicated_df.drop("digest"), output_dir, write_batch, every
    )


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alerts written by :func:`start_alerts`."""
    return _alert_table(spark, output_dir).read()


def start_alerts(
    records_df: DataFrame,
    output_dir: str,
    window_seconds: int = 600,
    min_count: int = 3,
    every: str | None = None,
) -> StreamingQuery:
    """Alert when at least ``min_count`` typed records for a vehicle have the same warning light on in one window.

    Each record is counted once, even if it is redelivered or arrives late. Counts are kept in the state store.
    The output table holds only alerts, upserted as one row each, so later records never create a duplicate alert.
    """
    alert_table = _alert_table(records_df.sparkSession, output_dir)
    active_lights_sql = matching_labels(
        (light, f"lower(diagnostic_data.warning_lights.{light}) = 'on'")
        for light in _WARNING_LIGHTS
    )
    lights_df = records_df.selectExpr(
        "record_id", "vehicle_id", "recorded_at", f"{active_lights_sql} AS lights"
    ).dropna()
    counts_df = (
        deduplicate_stream(lights_df.filter("size(lights) > 0"), ["record_id"])
        .withColumn("light", explode("lights"))
        .groupBy(
            "vehicle_id",
            period_start(col("recorded_at"), window_seconds).alias("window_start"),
            "light",
        )
        .agg(
            count("*").alias("on_count"),
            F.min("recorded_at").alias("first_on"),
            F.max("recorded_at").alias("last_on"),
        )
    )

    def upsert_alerts(updates_df: DataFrame, batch_id: int) -> None:
        with cached(updates_df):
            # Force evaluation: state only advances when the batch is consumed, and a replayed merge would skip it.
            updates_df.count()
            alert_table.merge(batch_id, updates_df)

    return for_each_batch(
        counts_df.filter(col("on_count") >= min_count), output_dir, upsert_alerts, every
    )


def _alert_table(spark: SparkSession, output_dir: str) -> MergedTable:
    merge_rules = {"on_count": "max", "first_on": "min", "last_on": "max"}
    return MergedTable(
        spark,
        f"{output_dir}/alerts",
        ["vehicle_id", "window_start", "light"],
        merge_rules,
    )
