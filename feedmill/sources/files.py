"""Single-call readers for CSV and JSON Lines files with a declared schema."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmill.functions.csv_cells import has_unclosed_quote
from feedmill.operators.csv_records import join_quoted_lines
from feedmill.operators.csv_scan import scan_csv
from feedmill.operators.json_decode import decode_json, decode_json_strictly
from feedmill.schemas import Schema
from feedmill.sources.lines import NumberedLines, numbered_lines, read_lines
from feedmill.sources.listing import Paths
from feedmill.workspace import scratch_tables, stage_table


@contextmanager
def csv_records(
    spark: SparkSession,
    paths: Paths,
    multi_line: bool = False,
    short_names: bool = False,
) -> Iterator[NumberedLines]:
    """Yield the headers and records of UTF-8 CSV files like :func:`numbered_lines`, plus an ``is_unclosed`` flag.

    With ``multi_line``, quoted fields may contain line breaks, which requires shuffling the text.
    Otherwise each line is a record, and a line that ends inside quotes is flagged as unclosed.
    """
    with numbered_lines(spark, paths, short_names, "\n" if multi_line else None) as (
        lines,
        first_lines,
    ):
        if not multi_line:
            yield NumberedLines(
                lines.withColumn("is_unclosed", has_unclosed_quote(col("line"))),
                first_lines,
            )
            return
        with scratch_tables(spark, "csv-records") as stage:
            records = join_quoted_lines(lines, stage)
            yield NumberedLines(records, records.filter("line_no = 1"))


def read_csv_cells(
    spark: SparkSession,
    paths: Paths,
    schema: Schema,
    null_markers: Sequence[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read the schema's columns from CSV files as strings, with the full path in ``file_name``.

    Each file has its own header. A record with an unclosed quote fails the job.
    """
    error_message_expr = "'Unclosed quote in line ' || line_no || ' of ' || file_name"
    with csv_records(spark, paths, multi_line) as (records, first_lines):
        validated_df = records.filter(
            f"assert_true(NOT is_unclosed, {error_message_expr}) IS NULL"
        )
        return stage_table(
            scan_csv(validated_df, schema, null_markers, first_lines), "csv-cells"
        )


def read_json_strictly(spark: SparkSession, paths: Paths, schema: Schema) -> DataFrame:
    """Read JSON Lines files as typed records. A blank line, malformed JSON or schema mismatch fails the job."""
    return decode_json_strictly(read_lines(spark, paths), schema)


def read_json_tolerantly(
    spark: SparkSession, paths: Paths, schema: Schema
) -> DataFrame:
    """Read JSON Lines files, returning every line with its typed ``record`` and any error in ``problem``."""
    return decode_json(read_lines(spark, paths), schema)
