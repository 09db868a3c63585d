"""Reconcile every input file: records received, invalid lines and rows loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, count_if, expr, lit

from feedmill.plans.engagement import records as engagement
from feedmill.plans.quakes.convert import (
    build_conversion_rules,
    find_rejected_cells,
    parse_quake_lines,
)
from feedmill.plans.telemetry import lines as telemetry
from feedmill.schemas.telemetry import TELEMETRY_LINE


def summarise_file_quality(
    quake_lines: DataFrame, engagement_lines: DataFrame, telemetry_lines: DataFrame
) -> DataFrame:
    """Return quality metrics per feed and file, using each feed's own validation rules.

    The engagement load quarantines individual lines. The telemetry split and the conversion of
    earthquake files to Avro reject the entire file if any line is invalid.
    """
    is_rejected = expr("reason IS NOT NULL")
    validated_df = (
        _select_validation_results(
            "quake",
            parse_quake_lines(quake_lines),
            build_conversion_rules()["avro"].line_fails(),
            "NOT is_header",
        )
        .union(
            _select_validation_results(
                "engagement", engagement.validate_lines(engagement_lines), is_rejected
            )
        )
        .union(
            _select_validation_results(
                "telemetry",
                telemetry.judge_lines(telemetry_lines, TELEMETRY_LINE.pick()),
                is_rejected,
            )
        )
    )
    stats_df = validated_df.groupBy("feed", "file_name").agg(
        count_if("is_record").alias("record_count"),
        count_if("is_bad").alias("bad_lines"),
        expr("min(if(is_bad, line_no, NULL)) AS first_bad_line_no"),
    )
    return stats_df.selectExpr(
        "*",
        "if(feed = 'engagement' OR bad_lines = 0, record_count - bad_lines, 0) AS loaded_rows",
    )


def summarise_validation_errors(
    quake_lines: DataFrame, engagement_lines: DataFrame, telemetry_lines: DataFrame
) -> DataFrame:
    """Return the affected line and file counts, and the first affected line, per feed, reason and field.

    A line is counted once per invalid field. ``field_name`` is null if the error isn't specific to a field.
    """
    columns = (
        "reason",
        "explode_outer(bad_fields) AS field_name",
        "file_name",
        "line_id",
    )
    rejected_engagement = engagement.validate_lines(engagement_lines).filter(
        "reason IS NOT NULL"
    )
    errors_df = (
        rejected_engagement.selectExpr("'engagement' AS feed", *columns)
        .union(
            telemetry.rejected_lines(telemetry_lines).selectExpr(
                "'telemetry'", *columns
            )
        )
        .union(
            find_rejected_cells(quake_lines).selectExpr(
                "'quake'", "problem", "column_name", "file_name", "line_id"
            )
        )
    )
    return errors_df.groupBy("feed", "reason", "field_name").agg(
        count("*").alias("line_count"),
        countDistinct("file_name").alias("file_count"),
        F.min("line_id").alias("first_line_id"),
    )


def _select_validation_results(
    feed: str, df: DataFrame, is_bad: Column, is_record: str = "true"
) -> DataFrame:
    return df.select(
        lit(feed).alias("feed"),
        "file_name",
        "line_no",
        expr(f"{is_record} AS is_record"),
        is_bad.alias("is_bad"),
    )
