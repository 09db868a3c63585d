"""Load earthquake reports with row-level validation, so an invalid report does not fail the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    unix_date,
    unix_millis,
    unix_seconds,
    year,
)

from feedmill.functions.decimals import decimal_exact, decimal_half_even
from feedmill.functions.sql_text import matching_labels, quote_text
from feedmill.functions.text import null_if_missing
from feedmill.functions.times import (
    SECONDS_PER_DAY,
    parse_local_timestamp,
    parse_date,
    parse_time_of_day,
    parse_wall_clock,
    to_instant,
    utc_date,
)
from feedmill.operators.columns import with_columns_evaluated_once
from feedmill.operators.ordering import sort_for_partitioned_write
from feedmill.sinks.datasets import write_parquet
from feedmill.sources.datasets import read_parquet
from feedmill.storage import require_disjoint_paths
from feedmill.workspace import cached, run_concurrently

_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_DEPTH_PATTERN = quote_text(rf"\A({_NUMBER_PATTERN}) ?km\z")
_MAGNITUDE_PATTERN = quote_text(rf"\A({_NUMBER_PATTERN}) ([A-Za-z]+)\z")

_LOADED_REPORTS_SCHEMA = (
    "report_id bigint, event_time timestamp, latitude decimal(5,3), longitude decimal(6,3), depth_km double, "
    "magnitude_value double, magnitude_scale string, place string, issued_at timestamp, utc_year int"
)


def validate_reports(reports: DataFrame) -> DataFrame:
    """Add the parsed event time, latitude and longitude, and list any that fail to parse in ``bad_columns``."""
    parsed_df = with_columns_evaluated_once(
        reports,
        event_time=parse_local_timestamp(col("utc_date")),
        typed_latitude=decimal_half_even(col("latitude"), 5, 3),
        typed_longitude=decimal_half_even(col("longitude"), 6, 3),
    )
    raw_to_typed = {
        "utc_date": "event_time",
        "latitude": "typed_latitude",
        "longitude": "typed_longitude",
    }
    bad_columns = matching_labels(
        (raw_col, f"{typed_col} IS NULL") for raw_col, typed_col in raw_to_typed.items()
    )
    return parsed_df.selectExpr("*", f"{bad_columns} AS bad_columns")


def get_valid_reports(reports: DataFrame) -> DataFrame:
    """Return typed reports with a valid time and position. An unparseable depth or magnitude becomes null."""
    return _parse_valid_reports(validate_reports(reports))


def load_reports(reports: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Overwrite the table with valid reports, partitioned by ``utc_year``, and the quarantine with invalid ones."""
    require_disjoint_paths(table_path, quarantine_path)
    with cached(validate_reports(reports)) as validated_df:
        valid_df = _parse_valid_reports(validated_df).withColumn(
            "utc_year", year(utc_date(col("event_time")))
        )
        sorted_df = sort_for_partitioned_write(
            valid_df, ["utc_year", "event_time", "report_id"], validated_df.count()
        )
        invalid_df = validated_df.filter("size(bad_columns) > 0").select(
            *reports.columns, "bad_columns"
        )
        run_concurrently(
            reports.sparkSession,
            lambda: write_parquet(sorted_df, table_path, partition_by="utc_year"),
            lambda: write_parquet(invalid_df, quarantine_path),
        )


def read_loaded_reports(spark: SparkSession, table_path: str) -> DataFrame:
    return read_parquet(spark, table_path, _LOADED_REPORTS_SCHEMA)


def cast_cells_per_format(reports: DataFrame, zone: str = "UTC") -> DataFrame:
    """Cast each report's times and coordinates to the types of both storage formats, with null for failed casts.

    Avro stores an instant, parsed in ``zone``, and rounded coordinates. Parquet stores wall-clock
    time and only exact coordinates. No report is dropped, so the two can be compared cell by cell.
    """
    columns = {
        "epoch_millis": unix_millis(parse_local_timestamp(col("utc_date"), zone)),
        "wall_clock": parse_wall_clock(col("utc_date")),
        "epoch_days": unix_date(parse_date(col("local_date"))),
        "hour_millis": parse_time_of_day(col("local_hour")),
    }
    for name, precision in (("latitude", 5), ("longitude", 6)):
        columns[f"rounded_{name}"] = decimal_half_even(col(name), precision, 3)
        columns[f"exact_{name}"] = decimal_exact(col(name), precision, 3)
    return reports.withColumns(columns).select("report_id", *columns)


def audit_local_offsets(reports: DataFrame) -> DataFrame:
    """Count reports by year and by the offset between their local and UTC timestamps.

    Correct reports use one of the time zone's few offsets, so a rare offset suggests an incorrect value.
    """
    parsed_df = with_columns_evaluated_once(
        reports,
        utc_clock=parse_wall_clock(col("utc_date")),
        local_day=unix_date(parse_date(col("local_date"))),
        local_millis=parse_time_of_day(col("local_hour")),
    )
    local_seconds = expr(f"local_day * {SECONDS_PER_DAY}L + local_millis DIV 1000")
    offset = local_seconds - unix_seconds(to_instant(col("utc_clock")))
    return (
        parsed_df.select(
            year("utc_clock").alias("utc_year"),
            offset.alias("offset_seconds"),
            "report_id",
        )
        .filter("offset_seconds IS NOT NULL")
        .groupBy("utc_year", "offset_seconds")
        .agg(
            count("*").alias("report_count"),
            F.min("report_id").alias("first_report_id"),
        )
        .selectExpr(
            "utc_year",
            "offset_seconds",
            "report_count",
            "report_count / sum(report_count) OVER (PARTITION BY utc_year) AS year_share",
            "first_report_id",
        )
    )


def _parse_valid_reports(validated_df: DataFrame) -> DataFrame:
    is_valid = "event_time IS NOT NULL AND typed_latitude IS NOT NULL AND typed_longitude IS NOT NULL"
    return validated_df.filter(is_valid).select(
        "report_id",
        "event_time",
        expr("typed_latitude AS latitude"),
        expr("typed_longitude AS longitude"),
        expr(
            f"double(nullif(regexp_extract(profundity, {_DEPTH_PATTERN}), '')) AS depth_km"
        ),
        expr(
            f"double(nullif(regexp_extract(magnitude, {_MAGNITUDE_PATTERN}), '')) AS magnitude_value"
        ),
        expr(
            f"nullif(regexp_extract(magnitude, {_MAGNITUDE_PATTERN}, 2), '') AS magnitude_scale"
        ),
        null_if_missing(col("place")).alias("place"),
        "issued_at",
    )
