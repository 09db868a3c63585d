"""Convert arbitrary CSV data with a user-supplied schema, using the same typing rules as the built-in feed."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from feedmill.formats import Target
from feedmill.functions.sql_text import matching_labels, quote_name, quote_text
from feedmill.functions.text import MISSING_MARKERS
from feedmill.functions.times import ISO_DATE
from feedmill.operators.csv_scan import locate_cells
from feedmill.operators.csv_typing import CsvRules, parse_cells
from feedmill.schemas import Schema, read_avro_schema
from feedmill.sinks.datasets import with_times_of_day, write_dataset, write_parquet
from feedmill.sources.datasets import read_parquet
from feedmill.sources.files import csv_records
from feedmill.sources.listing import Paths
from feedmill.storage import require_disjoint_paths
from feedmill.workspace import cached, run_concurrently

# The ``bad_fields`` marker for a record that can't be split into cells.
UNCLOSED_QUOTE = "<unclosed quote>"


def convert_csv_files(
    spark: SparkSession,
    csv_files: Paths,
    schema_file: str,
    outputs: Mapping[Target, str],
    quarantine: str,
    zone: str = "UTC",
    date_format: str = ISO_DATE,
    multi_line: bool = False,
) -> Schema:
    """Convert UTF-8 CSV files using the Avro schema in ``schema_file``, and return that schema.

    Valid records are written to every path in ``outputs``. Columns are matched by header name, and undeclared
    columns are dropped. Empty cells become null, and missing cells take the field's default. Decimals are rounded
    half to even, and timestamps are parsed in ``zone``. With ``multi_line``, quoted cells may contain line breaks.

    A record is written to ``quarantine``, with its ``bad_fields``, if a cell can't be parsed as its field's type,
    a required field is null or a quote is unclosed.
    """
    require_disjoint_paths(quarantine, *outputs.values())
    schema = read_avro_schema(spark, schema_file)
    rules = CsvRules(schema, null_markers=("",), zone=zone)
    with _parse_valid_records(
        spark, csv_files, rules, quarantine, date_format, multi_line
    ) as valid_df:
        run_concurrently(
            spark,
            *(
                partial(write_dataset, valid_df, path, fmt, schema)
                for fmt, path in outputs.items()
            ),
        )
    return schema


def import_spreadsheets(
    spark: SparkSession,
    csv_files: Paths,
    schema: Schema,
    date_format: str,
    output: str,
    quarantine: str,
    zone: str = "UTC",
) -> None:
    """Convert CSV exports from other tools to Parquet.

    This differs from :func:`convert_csv_files` in three ways: quoted cells may always contain line breaks,
    all missing-value markers (such as ``NA``) become null, and times of day use Parquet's TIME logical type
    so that other readers don't interpret them as numbers.
    """
    require_disjoint_paths(output, quarantine)
    rules = CsvRules(schema, null_markers=MISSING_MARKERS, zone=zone)
    with (
        _parse_valid_records(
            spark, csv_files, rules, quarantine, date_format, multi_line=True
        ) as valid_df,
        with_times_of_day(valid_df, schema) as typed_df,
    ):
        write_parquet(typed_df, output)


def read_imported(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read :func:`import_spreadsheets` output, with times of day as milliseconds so any session supports them."""
    time_fields = [field for field in schema.members if field.kind == "time"]
    df = read_parquet(
        spark,
        path,
        schema.with_members(*(replace(field, kind="long") for field in time_fields)),
    )
    return df.withColumns(
        {
            field.name: expr(f"int({quote_name(field.name)} DIV 1000)")
            for field in time_fields
        }
    )


@contextmanager
def _parse_valid_records(
    spark: SparkSession,
    csv_files: Paths,
    rules: CsvRules,
    quarantine: str,
    date_format: str,
    multi_line: bool,
) -> Iterator[DataFrame]:
    """Parse the files once, quarantine invalid records, and yield the valid ones for the caller to write."""
    schema = rules.schema
    errors_expr = matching_labels(
        (
            field.key,
            (
                rules.cell_fails(field)
                if field.nullable
                else f"record.{quote_name(field.name)} IS NULL"
            ),
        )
        for field in schema.members
    )
    with csv_records(spark, csv_files, multi_line) as (lines, first_lines):
        validated_df = (
            parse_cells(
                locate_cells(lines, schema, first_lines),
                schema,
                rules.null_markers,
                date_format,
            )
            .filter("is_unclosed OR NOT is_header")
            .withColumn("record", struct(*rules.stored_columns()))
            .withColumn(
                "bad_fields",
                expr(
                    f"if(is_unclosed, array({quote_text(UNCLOSED_QUOTE)}), {errors_expr})"
                ),
            )
            .selectExpr(
                "file_name",
                "line_no",
                "if(size(bad_fields) > 0, line, NULL) AS line",
                "bad_fields",
                "record",
            )
        )
        with cached(validated_df):
            write_parquet(
                validated_df.filter("line IS NOT NULL").drop("record"), quarantine
            )
            yield validated_df.filter("line IS NULL").select("record.*")
