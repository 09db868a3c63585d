"""Read telemetry files in strict mode: a file with any invalid line produces no records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from feedmill.errors import MalformedFileError
from feedmill.operators.lookup import lookup_join
from feedmill.plans.telemetry.lines import judge_lines
from feedmill.schemas import Schema
from feedmill.sources.lines import numbered_lines
from feedmill.sources.listing import Paths
from feedmill.workspace import cut_lineage, stage_table


def read_strictly(spark: SparkSession, json_files: Paths) -> DataFrame:
    """Validate all files, then return one nested, typed row per line.

    On failure, raise :class:`MalformedFileError` with the first invalid file, its first invalid line and the reason.
    """
    with numbered_lines(spark, json_files) as numbered:
        validated = _validate_and_materialize(numbered.lines)
    if failure := _get_first_error_per_file(validated).orderBy("file_name").first():
        raise MalformedFileError(failure.file_name, failure.line_no, failure.reason)
    return validated.select("record.*")


def get_strict_read_results(
    lines: DataFrame, projection: Schema | None = None
) -> DataFrame:
    """Read each file of a landing table in strict mode, returning failures as rows instead of raising.

    A valid file produces every line, with the ``projection`` fields as ``record``. An invalid file produces
    only its first invalid line, with the rejection ``reason``.
    """
    validated = _validate_and_materialize(lines, projection)
    first_errors = cut_lineage(_get_first_error_per_file(validated))
    valid = lookup_join(
        validated,
        first_errors.select("file_name"),
        ["file_name"],
        spread_by="line_id",
        how="left_anti",
    )
    return valid.unionByName(first_errors, allowMissingColumns=True).select(
        *validated.columns
    )


def _validate_and_materialize(
    lines: DataFrame, projection: Schema | None = None
) -> DataFrame:
    """Parse lines once and stage them in a columnar format, so scanning for errors reads very little data."""
    validated = judge_lines(lines, projection).select(
        "line_id", "file_name", "line_no", "reason", "record"
    )
    return stage_table(validated, "strict-scan")


def _get_first_error_per_file(validated: DataFrame) -> DataFrame:
    first_error = F.min(struct("line_no", "line_id", "reason")).alias("first")
    return (
        validated.filter("reason IS NOT NULL")
        .groupBy("file_name")
        .agg(first_error)
        .select("file_name", "first.*")
    )
