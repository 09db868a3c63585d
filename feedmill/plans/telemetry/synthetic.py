"""Generate a reproducible synthetic telemetry feed of any size for load tests.

Every value is derived from a hash of the seed, the field and the record number. Records are therefore
deterministic across clusters, batches and retries, and generating them requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from feedmill.functions.draws import seeded_randint
from feedmill.functions.sql_text import named_struct, quote_text
from feedmill.functions.times import as_utc
from feedmill.messages import RECORD_TOPIC, build_keyed_messages
from feedmill.operators.conform import to_json_with_nulls
from feedmill.plans.telemetry.lines import ERROR_CODE
from feedmill.schemas import Field, Span
from feedmill.schemas.telemetry import TELEMETRY_LINE
from feedmill.sinks.datasets import write_lines
from feedmill.sinks.topics import TopicSink
from feedmill.sources.datasets import read_text
from feedmill.storage import require_path
from feedmill.workspace import compute_task_count

# ID prefixes, and the percentage of records that include each optional object.
_ID_PREFIXES = {"Vehicle_ID": "AGR-", "Implement_ID": "PLNTR-"}
_PRESENT_PERCENT = {"Diagnostic_Data": 80, "Implement": 70}

# A vehicle brakes only while its accelerator position is below the threshold.
_ACCELERATOR = "Accelerator_Pedal_Position_Percentage"
_BRAKE = "Brake_Pedal_Position_Percentage"
_BRAKING_THRESHOLD = 10

_RECORDS_PER_TASK = 250_000


class Destination(Protocol):
    def deliver(self, lines: DataFrame, part: str | None = None) -> None:
        """Write the full feed, or one named ``part`` of an unbounded feed, replacing any earlier write of it."""


@dataclass(frozen=True)
class FileDestination:
    """Writes JSON Lines files to a directory, which may be in an object storage bucket."""

    path: str

    def __post_init__(self) -> None:
        require_path(self.path)

    def deliver(self, lines: DataFrame, part: str | None = None) -> None:
        write_lines(lines, f"{self.path}/{part}" if part else self.path)


@dataclass(frozen=True)
class TopicDestination:
    """Publishes messages with random keys to a topic."""

    topics: TopicSink
    topic: str = RECORD_TOPIC

    def deliver(self, lines: DataFrame, part: str | None = None) -> None:
        self.topics.send(
            build_keyed_messages(lines, self.topic),
            delivery=part and f"{self.topic}/{part}",
        )


def generate_feed(
    spark: SparkSession,
    count: int,
    destination: Destination,
    seed: int = 42,
    clock: datetime | None = None,
) -> None:
    """Generate records numbered 1 to ``count`` and write them to ``destination``."""
    destination.deliver(generate_lines(spark, count, seed, clock))


def generate_lines(
    spark: SparkSession,
    count: int,
    seed: int = 42,
    clock: datetime | None = None,
    first_no: int = 1,
) -> DataFrame:
    """Generate ``count`` rows of ``record_no`` and ``line``, sampling fields uniformly from their nominal values."""
    if count < 0:
        raise ValueError(f"The record count must not be negative, but is {count}.")
    num_partitions = compute_task_count(spark, count, _RECORDS_PER_TASK)
    record_numbers = spark.range(
        first_no, first_no + count, numPartitions=num_partitions
    ).toDF("record_no")
    record_expr = _random_value_expr(
        TELEMETRY_LINE, seed, f"{as_utc(clock):%Y-%m-%dT%H:%M:%SZ}"
    )
    return record_numbers.select(
        "record_no", to_json_with_nulls(record_expr).alias("line")
    )


def read_generated(spark: SparkSession, path: str) -> DataFrame:
    """Read generated lines with their record number, IDs and the fields used to check value distributions."""
    projection = TELEMETRY_LINE.pick(
        "Vehicle_ID",
        "Engine_RPM",
        _ACCELERATOR,
        _BRAKE,
        ERROR_CODE,
        "Implement.Implement_ID",
    )
    parsed = from_json("line", projection.spark_type()).alias("parsed")
    return (
        read_text(spark, path)
        .select("line", parsed)
        .selectExpr(
            f"bigint(substring(parsed.Vehicle_ID, {len(_ID_PREFIXES['Vehicle_ID']) + 1})) AS record_no",
            "parsed.Vehicle_ID AS vehicle_id",
            "parsed.Implement.Implement_ID AS implement_id",
            "parsed.Diagnostic_Data IS NOT NULL AS has_diagnostics",
            "parsed.Engine_RPM AS engine_rpm",
            f"parsed.{_ACCELERATOR} AS accelerator",
            f"parsed.{_BRAKE} AS brake",
            "line",
        )
    )


def _random_value_expr(field: Field, seed: int, timestamp: str) -> str:
    """Build a Spark SQL expression that generates the value of ``field`` for each ``record_no``."""

    def randint_expr(upper_bound: int) -> str:
        return seeded_randint(upper_bound, seed, field.key, "record_no")

    if field.kind == "record":
        struct_expr = named_struct(
            {
                m.key: _random_value_expr(m, seed, timestamp)
                for m in field.members
                if m.kind != "map"
            }
        )
        percent = _PRESENT_PERCENT.get(field.key)
        return (
            struct_expr
            if percent is None
            else f"if({randint_expr(100)} < {percent}, {struct_expr}, NULL)"
        )
    if field.key in _ID_PREFIXES:
        return f"concat('{_ID_PREFIXES[field.key]}', if(record_no < 100, lpad(record_no, 3, '0'), string(record_no)))"
    if field.key == "Timestamp":
        return quote_text(timestamp)
    if not isinstance(field.nominal, Span):
        choices = ", ".join(
            "NULL" if choice is None else quote_text(choice) for choice in field.nominal
        )
        return f"elt(int({randint_expr(len(field.nominal))}) + 1, {choices})"

    scale_factor = 10**field.nominal.decimals
    low = round(field.nominal.low * scale_factor)
    high = round(field.nominal.high * scale_factor)
    value = f"({low} + {randint_expr(high - low + 1)})"
    if field.key == _BRAKE:
        return f"if({_random_value_expr(TELEMETRY_LINE.member(_ACCELERATOR), seed, timestamp)} < {_BRAKING_THRESHOLD}, {value}, 0)"
    return value if field.kind in ("int", "long") else f"{value} / {scale_factor}D"
