"""Data quality checks beyond schema validation: out-of-range readings, defaulted values and sender health."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, unix_millis

from feedmill.functions import json_values
from feedmill.functions.times import parse_feed_timestamp
from feedmill.operators.ordering import exact_percentile
from feedmill.plans.telemetry.lines import judge_lines, parse_valid_records
from feedmill.schemas import Field, Span, record
from feedmill.schemas.telemetry import DIAGNOSTICS, TELEMETRY_LINE, VEHICLE
from feedmill.workspace import cut_lineage


def out_of_range_readings(lines: DataFrame) -> DataFrame:
    """Return one row per valid line and vehicle reading outside its nominal range, with ``side`` as low or high."""
    fields = VEHICLE.without(DIAGNOSTICS.name).walk()
    range_fields = {
        ".".join(path): field
        for path, field in fields
        if isinstance(field.nominal, Span)
    }
    # Compare readings at their source precision, before they are narrowed to 32 bits for storage.
    double_fields = tuple(
        replace(field, kind="double")
        for field in range_fields.values()
        if field.kind == "float"
    )
    out_of_range = {
        path: f"{path} < {f.nominal.low}D OR {path} > {f.nominal.high}D"
        for path, f in range_fields.items()
    }
    any_out_of_range = " OR ".join(out_of_range.values())
    readings = ", ".join(
        f"""struct('{field.key}' AS field_name, double({path}) AS reading,
            if({out_of_range[path]}, if({path} < {field.nominal.low}D, 'low', 'high'), NULL) AS side)"""
        for path, field in range_fields.items()
    )
    return (
        parse_valid_records(lines, "Vehicle_ID", *range_fields, also=double_fields)
        .selectExpr(
            "line_id",
            "Vehicle_ID AS vehicle_id",
            f"inline(if({any_out_of_range}, array({readings}), NULL))",
        )
        .filter("side IS NOT NULL")
        .select("line_id", "field_name", "vehicle_id", "reading", "side")
    )


def summarise_default_fills(lines: DataFrame) -> DataFrame:
    """Report each numeric diagnostic field's defaulted and coerced counts, and its mean with and without defaults."""
    groups = [
        DIAGNOSTICS.member("Component_Temperatures_C"),
        DIAGNOSTICS.member("Vibration"),
    ]
    raw_groups = (
        record(group.key, *(Field(field.key, "raw") for field in group.members))
        for group in groups
    )
    diagnostics = parse_valid_records(
        lines, also=(replace(DIAGNOSTICS, members=tuple(raw_groups)),)
    )

    def build_stats_expr(field: Field, raw_col: str) -> str:
        reported = f"try_cast({raw_col} AS {field.spark_type()})"
        return f"""struct(
            '{field.key}' AS field_name,
            count(*) AS row_count,
            count_if({raw_col} IS NULL) AS defaulted_count,
            count_if(schema_of_variant({raw_col}) IN ('STRING', 'BOOLEAN')) AS coerced_count,
            avg(coalesce({reported}, {json_values.absent_value(field)})) AS stored_mean,
            avg({reported}) AS reported_mean)"""

    stats_exprs = (
        build_stats_expr(f, f"Diagnostic_Data.{group.name}.{f.name}")
        for group in groups
        for f in group.members
    )
    totals = diagnostics.filter("Diagnostic_Data IS NOT NULL").selectExpr(
        f"array({', '.join(stats_exprs)}) AS gauges"
    )
    return totals.select(inline("gauges"))


def summarise_sender_health(
    lines: DataFrame, late_after_ms: int = 3_600_000
) -> DataFrame:
    """Report each sender's rejected line count and the lag from event time to arrival for its valid lines.

    ``p95_lag_ms`` is an exact percentile and is the recommended watermark delay for the sender.
    """
    event_time = parse_feed_timestamp(
        expr("if(reason IS NULL, record.Timestamp, NULL)")
    )
    lag = unix_millis("received_at") - unix_millis(event_time)
    lag_counts = cut_lineage(
        judge_lines(lines, TELEMETRY_LINE.pick("Timestamp"))
        .groupBy("sender_id", lag.alias("lag_ms"))
        .agg(count("*").alias("lines"), count("reason").alias("rejected"))
    )
    percentiles = exact_percentile(
        lag_counts.filter("lag_ms IS NOT NULL"),
        "sender_id",
        "lag_ms",
        "lines",
        percent=95,
    )
    return (
        lag_counts.unionByName(
            percentiles.withColumnRenamed("lag_ms", "p95"), allowMissingColumns=True
        )
        .groupBy("sender_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("rejected").alias("rejected_count"),
            expr("sum(if(lag_ms IS NOT NULL, lines, 0)) AS timed_count"),
            expr(f"sum(if(lag_ms > {late_after_ms}, lines, 0)) AS late_count"),
            F.max("p95").alias("p95_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )
