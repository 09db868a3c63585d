"""Recover quarantined telemetry lines whose only errors are numbers encoded as strings.

In every declared numeric field, at any depth, a string that parses as the field's type is cast to that
type. Diagnostic temperatures accept any numeric string and truncate the fraction. Nothing else is repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions.sql_text import quote_name
from feedmill.operators.json_decode import decode_json
from feedmill.operators.quarantine import REPLAYED, replay_quarantined_lines
from feedmill.plans.telemetry.split import TelemetrySplit
from feedmill.schemas import Schema
from feedmill.schemas.telemetry import IMPLEMENT, VEHICLE


def replay_quarantine(spark: SparkSession, split: TelemetrySplit) -> DataFrame:
    """Idempotently append repairable lines to both outputs of a split written with ``whole_files=False``.

    Unrepairable lines stay in quarantine unchanged. Return the recovered lines with their
    original rejection ``reason`` and the repaired ``record``.
    """
    return replay_quarantined_lines(
        spark,
        split.quarantine_path,
        split.vehicle_dataset(spark),
        repair=lambda lines: repair_lines(lines, split.stored_vehicle),
        store=lambda lines: split.store(lines.select("record.*"), addition=REPLAYED),
    )


def repair_lines(quarantined: DataFrame, vehicle_schema: Schema = VEHICLE) -> DataFrame:
    """Add the repaired ``record`` and an ``is_recovered`` flag that is true if the line is now valid."""
    lenient_schema = vehicle_schema.with_members(IMPLEMENT).everywhere(from_text=True)
    decoded = decode_json(
        quarantined.selectExpr("struct(*) AS original", "line"), lenient_schema
    )
    original_cols = (f"original.{quote_name(name)}" for name in quarantined.columns)
    return decoded.selectExpr(
        *original_cols, "record", "problem IS NULL AS is_recovered"
    )
