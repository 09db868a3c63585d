"""Telemetry jobs that run on the ``telemetry_lines`` and ``telemetry_records`` tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, expr, from_json, when

from feedmill.messages import IMPLEMENT_ENTITY
from feedmill.operators.json_profile import detect_schema_drift
from feedmill.operators.ordering import split_by_arrival
from feedmill.operators.schema_proposal import propose_schema
from feedmill.plans.telemetry import (
    agronomy,
    evolution,
    export,
    fleet,
    lines,
    quality,
    synthetic,
)
from feedmill.plans.telemetry.engine_model import score_check_engine
from feedmill.plans.telemetry.replay import replay_quarantine
from feedmill.plans.telemetry.split import TelemetrySplit
from feedmill.plans.telemetry.strict import get_strict_read_results
from feedmill.schemas import Schema, record, to_avro
from feedmill.schemas.telemetry import IMPLEMENT, TELEMETRY_LINE
from feedmill.sinks.datasets import store_table
from feedmill.sinks.objects import upload_lines
from feedmill.sinks.topics import FolderTopicSink
from feedmill.sources.datasets import read_text
from feedmill.sources.tables import read_repartitioned, read_table
from feedmill.workspace import create_run_folder

_TRAINING_CUTOFF = datetime(2024, 4, 22)
_MAIN_SENSORS = (
    "engine_rpm",
    "speed_km_h",
    "fuel_consumption_rate_l_hr",
    "hydraulic_pressure_psi",
    "engine_coolant_temp_c",
    "battery_voltage_v",
)


def telemetry_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split fully valid files into vehicle and implement outputs, publish notifications and return the rows."""
    split = TelemetrySplit(create_run_folder(spark, "telemetry-split"))
    split.run(_lines(spark, tables), FolderTopicSink(f"{split.folder}/topics"))
    return split.overview(spark)


def telemetry_rejected_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Write invalid lines and their rejection reasons to a quarantine table and return it."""
    quarantine_path = f"{create_run_folder(spark, 'telemetry')}/quarantine"
    rejected = store_table(lines.rejected_lines(_lines(spark, tables)), quarantine_path)
    return rejected.select("line_id", "file_name", "reason", "line")


def telemetry_strict_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read in strict mode, returning typed rows for valid files and the first error for each invalid file."""
    results = get_strict_read_results(
        _lines(spark, tables), TELEMETRY_LINE.pick(*lines.MAIN_VALUES.values())
    )
    return lines.select_main_values(
        results, "line_id", "file_name", "line_no", "reason"
    )


def telemetry_quarantine_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Split lines and quarantine invalid ones, then replay and return those fixed by casting numeric strings."""
    split = TelemetrySplit(create_run_folder(spark, "telemetry-replay"))
    split.write(_lines(spark, tables), whole_files=False)
    recovered = lines.select_main_values(
        replay_quarantine(spark, split), "line_id", "file_name", "reason"
    )
    return recovered.drop("longitude", "wear_count")


def telemetry_vehicle_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return all typed vehicle fields for each valid line."""
    return lines.vehicle_rows(_lines(spark, tables))


def telemetry_diagnostics(spark: SparkSession, tables: str) -> DataFrame:
    """Extract diagnostics from the valid lines that have them, applying defaults and numeric coercion."""
    return lines.diagnostic_rows(_lines(spark, tables))


def telemetry_wear_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Explode the wear maps into one typed row per entry."""
    return lines.explode_wear_indicators(_lines(spark, tables))


def telemetry_implement_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Write nested implement records to Parquet with their vehicle ID and timestamp, and return them flattened."""
    output_path = f"{create_run_folder(spark, 'telemetry')}/implements"
    return lines.flatten_implements(
        store_table(lines.keyed_implements(_lines(spark, tables)), output_path)
    )


def telemetry_range_check(spark: SparkSession, tables: str) -> DataFrame:
    """Return vehicle readings that pass schema validation but fall outside their nominal range."""
    return quality.out_of_range_readings(_lines(spark, tables))


def telemetry_default_fill_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report how often each numeric diagnostic field is defaulted and how much that lowers its mean."""
    return quality.summarise_default_fills(_lines(spark, tables))


def telemetry_sender_health(spark: SparkSession, tables: str) -> DataFrame:
    """Report each sender's rejected and late line counts and its recommended watermark delay."""
    return quality.summarise_sender_health(_lines(spark, tables))


def telemetry_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Report the keys and JSON types observed in the feed and when each was first seen."""
    return detect_schema_drift(_lines(spark, tables), TELEMETRY_LINE)


def telemetry_schema_proposal(spark: SparkSession, tables: str) -> DataFrame:
    """Report each new field in the feed, its proposed handling and the updated Avro schema of its output."""
    proposal = propose_schema(_lines(spark, tables), TELEMETRY_LINE)
    vehicle_avro = to_avro(proposal.schema.without(IMPLEMENT.name))
    implement_avro = to_avro(
        record(IMPLEMENT_ENTITY, proposal.schema.member(IMPLEMENT.name))
    )
    is_implement_field = col("json_path").startswith(f"/{IMPLEMENT.key}/")
    return proposal.report.select(
        "*",
        when(is_implement_field, "implement").otherwise("vehicle").alias("output"),
        when(is_implement_field, implement_avro)
        .otherwise(vehicle_avro)
        .alias("avro_schema"),
    )


def telemetry_schema_evolution(
    spark: SparkSession, tables: str, changed_at: datetime = datetime(2024, 4, 20)
) -> DataFrame:
    """Write vehicle records with the schema version in effect at the time, then aggregate both versions as one table."""
    folder = create_run_folder(spark, "vehicle-versions")
    evolution.write_both_versions(_lines(spark, tables), folder, changed_at)
    return (
        evolution.read_all_versions(spark, folder)
        .groupBy("schema_version", expr("Firmware_Version AS firmware_version"))
        .agg(
            count("*").alias("row_count"),
            countDistinct("Vehicle_ID").alias("vehicle_count"),
            F.sum("Engine_RPM").alias("rpm_sum"),
        )
    )


def telemetry_object_upload(
    spark: SparkSession, tables: str, bucket: str = "local-bucket"
) -> DataFrame:
    """Upload every telemetry file unchanged to a bucket and return the resulting object store contents."""
    return upload_lines(
        read_table(spark, tables, "telemetry_lines"),
        create_run_folder(spark, "object-store"),
        bucket,
    )


def vehicle_state_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert batches of lines in arrival order and return the latest state of each vehicle."""
    states = fleet.VehicleStates(spark, create_run_folder(spark, "vehicle-states"))
    for batch_id, batch in split_by_arrival(_lines(spark, tables), "line_id").items():
        states.merge(batch_id, batch)
    return states.read()


def field_yield_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate yield and soil readings on a spatial grid, using the position of each implement's vehicle."""
    return agronomy.build_yield_grid(_lines(spark, tables))


def telemetry_export_jsonl(spark: SparkSession, tables: str) -> DataFrame:
    """Export typed records as JSON Lines files and return each written line with selected parsed fields."""
    output_path = f"{create_run_folder(spark, 'telemetry-export')}/lines"
    export.export_json_lines(
        read_repartitioned(spark, tables, "telemetry_records"), output_path
    )
    temperature_path = "Diagnostic_Data.Component_Temperatures_C.Engine"
    speed_field = replace(TELEMETRY_LINE.member("Speed_km_h"), kind="double")
    projection = TELEMETRY_LINE.pick(
        *lines.KEY_FIELDS, temperature_path, "Implement.Implement_ID"
    ).with_members(speed_field)
    return (
        read_text(spark, output_path)
        .select("line", _parse_json_column("line", projection))
        .selectExpr(
            "line",
            "parsed.Vehicle_ID AS vehicle_id",
            "parsed.Timestamp AS timestamp_text",
            "parsed.Speed_km_h AS speed_km_h",
            "parsed.Diagnostic_Data.`Component Temperatures_C`.Engine AS engine_temp_c",
            "parsed.Implement.Implement_ID AS implement_id",
            # Quotes inside strings are backslash-escaped, so this matches only the closing quotes of keys.
            r"""regexp_count(line, '":null(?<=\\w":null)') AS null_members""",
        )
    )


def telemetry_publish_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each typed record as a keyed JSON message and return the messages with selected parsed fields."""
    topic_sink = FolderTopicSink(create_run_folder(spark, "topics"))
    export.publish_records(
        read_repartitioned(spark, tables, "telemetry_records"), topic_sink
    )
    projection = TELEMETRY_LINE.pick(
        *lines.KEY_FIELDS, "Engine_RPM", lines.ERROR_CODE, "Implement.Implement_ID"
    )
    return (
        topic_sink.received(spark)
        .select("*", _parse_json_column("msg_value", projection))
        .selectExpr(
            "topic",
            "msg_key",
            "msg_value",
            "parsed.Vehicle_ID AS vehicle_id",
            "parsed.Timestamp AS timestamp_text",
            "parsed.Engine_RPM AS engine_rpm",
            "parsed.Diagnostic_Data IS NOT NULL AS has_diagnostics",
            "parsed.Implement IS NOT NULL AS has_implement",
        )
    )


def telemetry_conform_records(spark: SparkSession, tables: str) -> DataFrame:
    """Write typed records that conform to the vehicle schema as Avro and report each record's missing fields."""
    records = _read_records(spark, tables)
    folder = create_run_folder(spark, "telemetry-conformed")
    return export.write_conforming(
        records, f"{folder}/vehicles", f"{folder}/quarantine", reported=["odometer_km"]
    )


def telemetry_export_reimport(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip typed records through JSON Lines files into both outputs and reconcile them per vehicle."""
    records = read_repartitioned(spark, tables, "telemetry_records")
    return export.export_and_reimport(
        records, create_run_folder(spark, "telemetry-reimport")
    )


def load_test_telemetry(
    spark: SparkSession, tables: str, clock: datetime = datetime(2024, 4, 29)
) -> DataFrame:
    """Write a synthetic feed with the same row count as ``telemetry_records`` and return its lines."""
    output_path = f"{create_run_folder(spark, 'load-test')}/lines"
    synthetic.generate_feed(
        spark,
        _read_records(spark, tables).count(),
        synthetic.FileDestination(output_path),
        clock=clock,
    )
    return synthetic.read_generated(spark, output_path)


def vehicle_daily_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate working time, distance, fuel and implement usage per vehicle and day."""
    return fleet.compute_daily_usage(_read_records(spark, tables))


def vehicle_fault_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Find each vehicle's runs of consecutive readings with the same error code."""
    return fleet.find_fault_episodes(_read_records(spark, tables))


def sensor_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate daily quantiles of the main sensors across the fleet."""
    return fleet.estimate_daily_sensor_quantiles(
        _read_records(spark, tables), _MAIN_SENSORS
    )


def soil_zone_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster soil readings into four management zones."""
    return agronomy.cluster_soil_zones(_read_records(spark, tables))


def check_engine_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train on records before the cutoff and predict the check-engine light probability for later records."""
    return score_check_engine(_read_records(spark, tables), _TRAINING_CUTOFF)


def yield_gap_fill_model(spark: SparkSession, tables: str) -> DataFrame:
    """Return each implement record's yield, imputing missing values from its soil and sowing readings."""
    return agronomy.fill_yield_gaps(_read_records(spark, tables), _TRAINING_CUTOFF)


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_repartitioned(spark, tables, "telemetry_lines")


def _read_records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "telemetry_records")


def _parse_json_column(column: str, schema: Schema) -> Column:
    return from_json(column, schema.spark_type(source_keys=True)).alias("parsed")
