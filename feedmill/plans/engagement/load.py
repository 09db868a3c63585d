"""Full load of engagement JSON lines into an Avro dataset and a quarantine table."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from feedmill.errors import SchemaViolation
from feedmill.formats import Target
from feedmill.operators.json_decode import SCHEMA_VIOLATION
from feedmill.plans.engagement.records import validate_lines, stored_columns
from feedmill.schemas import Schema
from feedmill.schemas.engagement import ENGAGEMENT
from feedmill.sinks.datasets import write_parquet
from feedmill.sinks.shards import ShardedDataset
from feedmill.sources.lines import read_lines
from feedmill.sources.listing import Paths
from feedmill.storage import escape_glob, require_disjoint_paths
from feedmill.workspace import cached

CODEC = "deflate"


@dataclass(frozen=True)
class EngagementLoad:
    """An engagement load and its settings. By default, each run overwrites the previous output.

    output:            the Avro dataset, whose files are named ``<output>-NNNNN-of-MMMMM.avro``.
    quarantine:        the Parquet table of rejected lines, each with its ``reason``.
    zone:              the time zone used to parse ``Timestamp``.
    fail_on_violation: whether a line with a valid timestamp that violates the schema fails the run,
                       before anything is overwritten, instead of being quarantined.
    batch:             if set, the label under which this run is idempotently appended to both outputs.
    """

    output: str
    quarantine: str
    schema: Schema = ENGAGEMENT
    zone: str = "UTC"
    fail_on_violation: bool = False
    batch: str | None = None

    def __post_init__(self) -> None:
        require_disjoint_paths(self.output, self.quarantine)

    @property
    def quarantine_path(self) -> str:
        return f"{self.quarantine}/{self.batch}" if self.batch else self.quarantine

    def dataset(self, spark: SparkSession) -> ShardedDataset:
        return ShardedDataset(
            spark, self.output, Target("avro", CODEC), self.schema
        ).addition(self.batch)

    def load_files(self, spark: SparkSession, json_files: Paths) -> None:
        self.load(read_lines(spark, json_files))

    def load(self, lines: DataFrame) -> None:
        """Parse each line once and write it to exactly one of the two outputs, without a shuffle."""
        with cache_validated_lines(lines, self.schema, self.zone) as validated_df:
            if self.fail_on_violation and (
                violation := validated_df.filter(
                    col("reason") == SCHEMA_VIOLATION
                ).first()
            ):
                raise SchemaViolation(violation.bad_fields, violation.line)
            valid_df = validated_df.filter("reason IS NULL").select(
                stored_columns(self.schema)
            )
            self.dataset(lines.sparkSession).write(
                valid_df, keep_earlier=self.batch is not None
            )
            write_parquet(select_quarantine_rows(validated_df), self.quarantine_path)

    def records(self, spark: SparkSession) -> DataFrame:
        return self.dataset(spark).read()

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(escape_glob(self.quarantine_path))


def cache_validated_lines(
    lines: DataFrame, schema: Schema, zone: str
) -> AbstractContextManager[DataFrame]:
    """Validate and cache lines for multiple writes. Only invalid lines keep their raw text, halving the cache size."""
    return cached(
        validate_lines(lines, schema, zone).withColumn(
            "line", expr("if(reason IS NULL, NULL, line)")
        )
    )


def select_quarantine_rows(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their original columns, ``reason`` and ``bad_fields``."""
    return validated_df.filter("reason IS NOT NULL").drop("record", "event_time")
