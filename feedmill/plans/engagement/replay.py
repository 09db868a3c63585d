"""Recover quarantined engagement lines whose only errors are known formatting issues.

The supported cases are ISO 8601 or space-padded timestamps, seconds sent as strings, and clicks
sent as 0/1 or as the strings "true"/"false". Nothing else is repaired.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    regexp_replace,
    translate,
    trim,
    when,
)

from feedmill.functions import json_values
from feedmill.functions.text import parse_boolean, parse_integer
from feedmill.functions.times import parse_local_timestamp
from feedmill.operators.columns import with_columns_evaluated_once
from feedmill.operators.json_decode import decode_json
from feedmill.operators.quarantine import REPLAYED, replay_quarantined_lines
from feedmill.plans.engagement.load import EngagementLoad
from feedmill.plans.engagement.records import EPOCH_FIELD, stored_columns
from feedmill.schemas import Field, Schema


def replay_quarantine(spark: SparkSession, load: EngagementLoad) -> DataFrame:
    """Idempotently append repairable quarantined lines to the load's dataset, leaving the rest in quarantine.

    Returns the recovered lines with their repaired records. The next full load overwrites both the
    dataset and its quarantine, including any rows added by a replay.
    """
    dataset = load.dataset(spark)
    output_columns = stored_columns(load.schema)
    recovered_df = replay_quarantined_lines(
        spark,
        load.quarantine_path,
        dataset,
        repair=lambda df: repair_lines(df, load.schema, load.zone),
        store=lambda df: dataset.addition(REPLAYED).write(
            df.select(output_columns), keep_earlier=True
        ),
    )
    return recovered_df.select("*", *output_columns).drop("record", "event_time")


def repair_lines(
    quarantined_df: DataFrame, schema: Schema, zone: str = "UTC"
) -> DataFrame:
    """Add the repaired ``record``, its ``event_time``, and ``is_recovered`` (true if it passes load validation)."""
    input_schema = schema.without(EPOCH_FIELD)
    repair_fns = {
        "Timestamp": _repair_timestamp,
        "EngagementMetric_secondswatched": _repair_seconds,
        "PredictionClicked": _repair_click,
        "MerchandisingClicked": _repair_click,
    }
    raw_schema = input_schema.with_members(
        *(replace(input_schema.member(name), kind="raw") for name in repair_fns)
    )
    decoded_df = decode_json(
        quarantined_df.withColumnRenamed("bad_fields", "first_bad_fields"),
        input_schema,
        raw_schema,
    )
    record = col("record")
    for name, repair_fn in repair_fns.items():
        record = record.withField(name, repair_fn(f"record.{name}"))

    repaired_df = with_columns_evaluated_once(decoded_df, repaired=record)
    parsed_df = with_columns_evaluated_once(
        repaired_df, event_time=parse_local_timestamp(col("repaired.Timestamp"), zone)
    )
    checks = [
        "event_time IS NOT NULL",
        f"forall(bad_fields, name -> name IN {tuple(repair_fns)})",
        *(f"repaired.{name} IS NOT NULL" for name in repair_fns),
    ]
    validated_df = parsed_df.withColumn(
        "is_recovered", expr(" AND ".join(checks))
    ).drop("problem", "bad_fields", "record")
    return validated_df.withColumnsRenamed(
        {"first_bad_fields": "bad_fields", "repaired": "record"}
    )


def _parse_if_json_type(kind: str, value: str) -> Column:
    return expr(json_values.typed(Field("value", kind), value))


def _repair_timestamp(value: str) -> Column:
    without_suffix = regexp_replace(
        trim(_parse_if_json_type("string", value)), r"(?:\.[0-9]+)?Z?\z", ""
    )
    return translate(without_suffix, "T", " ")


def _repair_seconds(value: str) -> Column:
    return coalesce(
        _parse_if_json_type("int", value),
        parse_integer(_parse_if_json_type("string", value), "int"),
    )


def _repair_click(value: str) -> Column:
    int_value = _parse_if_json_type("int", value)
    return coalesce(
        _parse_if_json_type("boolean", value),
        when(int_value.isin(0, 1), int_value == 1),
        parse_boolean(_parse_if_json_type("string", value)),
    )
