"""Export typed telemetry records as JSON feed lines, messages or vehicle Avro.

Typed records use the feed's field names in lower case, with the ``recorded_at`` instant replacing ``Timestamp``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from feedmill.errors import SchemaViolation
from feedmill.functions.times import format_feed_timestamp
from feedmill.messages import RECORD_TOPIC, build_keyed_messages
from feedmill.operators.conform import conform_to_schema, to_json_line
from feedmill.plans.telemetry.split import VEHICLE_CODEC, TelemetrySplit
from feedmill.schemas import Schema
from feedmill.schemas.telemetry import TELEMETRY_LINE, VEHICLE
from feedmill.sinks.datasets import write_avro, write_lines, write_parquet
from feedmill.sinks.topics import TopicSink
from feedmill.sources.datasets import read_text
from feedmill.storage import require_disjoint_paths
from feedmill.workspace import cached, cut_lineage, run_concurrently

_SOURCE_COLUMNS = {"Timestamp": "recorded_at"}


def to_feed_lines(records: DataFrame) -> DataFrame:
    """Serialize each record to a JSON feed ``line``, keeping explicit nulls and omitting ``record_id``."""
    formatted_df = _with_formatted_timestamp(records)
    return formatted_df.select(
        to_json_line(formatted_df, TELEMETRY_LINE, _SOURCE_COLUMNS).alias("line")
    )


def export_json_lines(records: DataFrame, output_path: str) -> None:
    """Overwrite ``output_path`` with the records as UTF-8 JSON Lines files."""
    write_lines(to_feed_lines(records), output_path)


def publish_records(
    records: DataFrame, sink: TopicSink, topic: str = RECORD_TOPIC
) -> None:
    """Publish each record to ``topic`` as a feed line with a random message key."""
    sink.send(build_keyed_messages(to_feed_lines(records), topic))


def conform_records(records: DataFrame, schema: Schema = VEHICLE) -> DataFrame:
    """Add a ``record`` struct conformed to ``schema``, and list missing required fields in ``missing_fields``."""
    return conform_to_schema(
        _with_formatted_timestamp(records), schema, _SOURCE_COLUMNS
    )


def write_conforming(
    records: DataFrame,
    output_path: str,
    quarantine_path: str,
    schema: Schema = VEHICLE,
    fail_on_violation: bool = False,
    reported: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate records, write those matching ``schema`` as Avro, and quarantine the rest with their missing fields.

    With ``fail_on_violation``, a nonconforming record fails the run before anything is overwritten.
    Returns one row per ``record_id`` with its ``conforms`` flag, its ``missing_fields``, and the
    stored values of the ``reported`` fields.
    """
    require_disjoint_paths(output_path, quarantine_path)
    conformed_df = conform_records(records.dropDuplicates(["record_id"]), schema)
    with cached(
        conformed_df.withColumn("conforms", expr("size(missing_fields) = 0"))
    ) as validated_df:
        reported_exprs = (
            f"if(conforms, record.{name}, NULL) AS {name}" for name in reported
        )
        report_df = cut_lineage(
            validated_df.selectExpr(
                "record_id", "conforms", "missing_fields", *reported_exprs
            )
        )
        if fail_on_violation and (
            violation := report_df.filter("NOT conforms").first()
        ):
            raise SchemaViolation(
                violation.missing_fields, f"record {violation.record_id}"
            )
        run_concurrently(
            records.sparkSession,
            lambda: write_avro(
                validated_df.filter("conforms").select("record.*"),
                output_path,
                schema,
                VEHICLE_CODEC,
            ),
            lambda: write_parquet(
                validated_df.filter("NOT conforms").drop("record", "conforms"),
                quarantine_path,
            ),
        )
    return report_df


def export_and_reimport(records: DataFrame, folder: str) -> DataFrame:
    """Export the records, re-ingest them through the line-level split, and reconcile row counts per vehicle.

    Each count is read back from the corresponding stored output, so a line lost in the round trip shows up
    as a difference between ``exported_lines`` and the sum of ``rejected_lines`` and ``vehicle_rows``.
    """
    spark = records.sparkSession
    export_json_lines(records, f"{folder}/export")
    exported_df = read_text(spark, f"{folder}/export")
    split = TelemetrySplit(folder, keyed_implements=True)
    split.write(exported_df, whole_files=False)

    vehicle_id_expr = "from_json(line, 'Vehicle_ID string').Vehicle_ID"
    tagged_df = (
        exported_df.selectExpr(
            f"{vehicle_id_expr} AS vehicle_id", "'exported' AS place"
        )
        .union(split.quarantined(spark).selectExpr(vehicle_id_expr, "'rejected'"))
        .union(
            split.vehicles(spark).selectExpr(
                "Vehicle_ID", "if(Diagnostic_Data IS NULL, 'vehicle', 'diagnosed')"
            )
        )
        .union(split.implements(spark).selectExpr("Vehicle_ID", "'implement'"))
    )
    return tagged_df.groupBy("vehicle_id").agg(
        expr("count_if(place = 'exported') AS exported_lines"),
        expr("count_if(place = 'rejected') AS rejected_lines"),
        expr("count_if(place IN ('vehicle', 'diagnosed')) AS vehicle_rows"),
        expr("count_if(place = 'diagnosed') AS diagnostic_rows"),
        expr("count_if(place = 'implement') AS implement_rows"),
    )


def _with_formatted_timestamp(records: DataFrame) -> DataFrame:
    return records.withColumn("recorded_at", format_feed_timestamp(col("recorded_at")))
