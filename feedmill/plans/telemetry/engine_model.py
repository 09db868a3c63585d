"""Telling a lit check-engine light from ordinary readings, for records that come without diagnostics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from feedmill.functions.times import timestamp_literal
from feedmill.operators.learning import score_probability
from feedmill.plans.telemetry.fleet import deduplicate_records
from feedmill.schemas import Field, Span
from feedmill.schemas.telemetry import FLAT_READINGS
from feedmill.workspace import cut_lineage

_LABEL_EXPR = "CASE lower(diagnostic_data.warning_lights.checkenginelight) WHEN 'on' THEN true WHEN 'off' THEN false END"


def score_check_engine(records: DataFrame, learn_before: datetime) -> DataFrame:
    """``record_id``, ``label`` and the ``probability`` that the light is on, for each record from ``learn_before`` on.

    A logistic regression learns from the flat readings of the earlier records that show the light.
    """
    numeric = [field for field in FLAT_READINGS if isinstance(field.nominal, Span)]
    timed = records.withColumn(
        "is_training", col("recorded_at") < timestamp_literal(learn_before)
    )
    useful = timed.withColumn("label", expr(_LABEL_EXPR)).filter(
        "NOT is_training OR (is_training AND label IS NOT NULL)"
    )
    examples = cut_lineage(
        deduplicate_records(
            useful, "is_training", "label", *map(_scale_reading, numeric)
        )
    )
    features = [field.name.lower() for field in numeric]
    scored = score_probability(
        examples.filter("is_training"), examples.filter("NOT is_training"), features
    )
    return scored.select("record_id", "label", "probability")


def _scale_reading(field: Field) -> str:
    """The reading on a scale on which its nominal range is -1 to 1.

    A value more than a whole range outside it is a failed sensor's stand-in, such as 65535 rpm or
    -40 degrees. Like a null or NaN it says nothing, and is taken as the middle of the range.
    """
    name, span = field.name.lower(), field.nominal
    scaled = f"({name} - {(span.low + span.high) / 2}D) / {(span.high - span.low) / 2}D"
    return f"if(abs({scaled}) <= 3, {scaled}, 0) AS {name}"
