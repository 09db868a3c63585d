"""Schema evolution for vehicle records: keep all schema versions readable as one table."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedmill.functions import json_values
from feedmill.functions.times import timestamp_literal
from feedmill.plans.telemetry.lines import parse_valid_records
from feedmill.plans.telemetry.split import VEHICLE_CODEC
from feedmill.schemas import Field, Schema
from feedmill.schemas.telemetry import VEHICLE
from feedmill.sinks.datasets import write_avro
from feedmill.sources.datasets import read_avro
from feedmill.workspace import cached

_FIRMWARE_FIELD = Field("Firmware_Version", "string", nullable=True)
VEHICLE_V2 = VEHICLE.with_members(
    replace(VEHICLE.member("Engine_RPM"), kind="long"), _FIRMWARE_FIELD
)


def write_both_versions(lines: DataFrame, folder: str, cutover_time: datetime) -> None:
    """Write valid lines using schema version 1 if received before ``cutover_time``, and version 2 otherwise."""
    field_names = [field.name for field in VEHICLE.members]
    records = parse_valid_records(
        lines, *field_names, also=(replace(_FIRMWARE_FIELD, kind="raw"),)
    ).select(
        *field_names,
        expr(json_values.typed(_FIRMWARE_FIELD, _FIRMWARE_FIELD.name)).alias(
            _FIRMWARE_FIELD.name
        ),
        (col("received_at") < timestamp_literal(cutover_time)).alias("is_old"),
    )
    with cached(records):
        v1_df = records.filter("is_old").select(*field_names)
        v2_df = (
            records.filter("NOT is_old")
            .drop("is_old")
            .withColumn("Engine_RPM", expr("bigint(Engine_RPM)"))
        )
        write_avro(v1_df, f"{folder}/schema_version=1", VEHICLE, VEHICLE_CODEC)
        write_avro(v2_df, f"{folder}/schema_version=2", VEHICLE_V2, VEHICLE_CODEC)


def read_all_versions(
    spark: SparkSession, folder: str, schema: Schema = VEHICLE_V2
) -> DataFrame:
    """Every ``schema_version=N`` dataset as one table. Avro widens and fills old records as it reads them."""
    return read_avro(spark, folder, schema, partitions="schema_version int")
