"""Convert earthquake CSV files to typed Avro and Parquet, with all-or-nothing validation per file.

The two formats follow different rules. Avro requires every cell, leaves text unchanged and rounds
coordinates half to even. Parquet stores missing-value markers as nulls, but rejects coordinates
that would lose precision and records with more fields than the header. A file without records becomes
an empty Avro dataset regardless of its header, while Parquet always requires all eight column names.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    expr,
    lit,
    spark_partition_id,
    when,
)

from feedmill.formats import ALL_OUTPUT_FORMATS, Target
from feedmill.functions.sql_text import quote_name, quote_text
from feedmill.functions.text import MISSING_MARKERS
from feedmill.functions.times import ISO_DATE
from feedmill.operators.csv_scan import locate_cells
from feedmill.operators.csv_typing import CsvRules, parse_cells
from feedmill.operators.lookup import lookup_join
from feedmill.operators.ordering import sort_for_partitioned_write
from feedmill.schemas import Field
from feedmill.schemas.quakes import QUAKE
from feedmill.sinks.datasets import dataset_writer
from feedmill.sinks.named import SLOT_COLUMN, NamedDatasets, slot, staged_path
from feedmill.sources.datasets import PathPattern, read_dataset
from feedmill.sources.files import csv_records
from feedmill.sources.lines import short_name
from feedmill.sources.listing import Paths, list_inputs, require_unique_names
from feedmill.storage import Storage, escape_glob
from feedmill.workspace import cached, cut_lineage, run_concurrently

# Each task writes its own split of a file. Repartition if the extra splits would have fewer records than this.
_MIN_RECORDS_PER_SPLIT = 10_000


def build_conversion_rules(zone: str = "UTC") -> dict[str, CsvRules]:
    """Return the conversion rules per format. Avro stores ``UTC_Date`` as an instant, parsed in ``zone``."""
    nullable_schema = QUAKE.with_members(
        Field("UTC_Date", "local_timestamp")
    ).everywhere(nullable=True)
    return {
        "avro": CsvRules(QUAKE, zone=zone),
        "parquet": CsvRules(
            nullable_schema,
            may_lose_digits=False,
            allows_surplus=False,
            null_markers=MISSING_MARKERS,
        ),
    }


def parse_quake_lines(
    lines: DataFrame, first_lines: DataFrame | None = None, date_format: str = ISO_DATE
) -> DataFrame:
    """Map the cells of every header and record in ``lines`` to the quake schema and parse them."""
    return parse_cells(
        locate_cells(lines, QUAKE, first_lines), QUAKE, date_format=date_format
    )


@dataclass(frozen=True)
class ConversionResult:
    """The result of a conversion run.

    ``report`` has one row per file and target: ``file_name``, ``file_format``, ``codec``, ``output_name``
    and a ``converted`` flag. ``reached`` lists the targets with at least one converted file.
    """

    report: DataFrame
    datasets: NamedDatasets
    reached: Sequence[Target]

    def failed(self) -> DataFrame:
        return (
            self.report.filter("NOT converted")
            .select("file_name", "file_format")
            .distinct()
        )

    def paths(self, file_format: str) -> list[PathPattern]:
        """Return glob patterns for one format's output datasets. They may also match datasets from other inputs."""
        targets = (
            target for target in self.reached if target.file_format == file_format
        )
        return [
            PathPattern(f"{escape_glob(self.datasets.folder)}/*{target.suffix}")
            for target in targets
        ]

    def read_stored(self, file_format: str) -> DataFrame:
        """Read the rows at :meth:`paths` as stored."""
        schema = build_conversion_rules()[file_format].schema
        return read_dataset(
            self.report.sparkSession, self.paths(file_format), schema, file_format
        )

    def read(self, file_format: str) -> DataFrame:
        """Read the rows this run wrote in one format, adding the source ``file_name`` to each."""
        stored_df = self.read_stored(file_format)
        named_df = stored_df.select(self.datasets.name_of().alias("output_name"), "*")
        run_df = lookup_join(
            named_df,
            self.report.select("output_name", "file_name"),
            ["output_name"],
            "UTC_Date",
        )
        return run_df.select("file_name", *stored_df.columns)


def csv_to_avro(
    spark: SparkSession,
    csv_files: Paths,
    output_folder: str,
    codec: str = "snappy",
    zone: str = "UTC",
) -> ConversionResult:
    """Convert CSV files to Avro with the codec ``null``, ``deflate`` or ``snappy``."""
    return convert_files(spark, csv_files, output_folder, [Target("avro", codec)], zone)


def csv_to_parquet(
    spark: SparkSession, csv_files: Paths, output_folder: str, codec: str = "SNAPPY"
) -> ConversionResult:
    """Convert CSV files to Parquet with the codec ``NONE``, ``SNAPPY``, ``GZIP`` or ``LZ4``."""
    return convert_files(spark, csv_files, output_folder, [Target("parquet", codec)])


def convert_files(
    spark: SparkSession,
    csv_files: Paths,
    output_folder: str,
    targets: Sequence[Target] = ALL_OUTPUT_FORMATS,
    zone: str = "UTC",
    date_format: str = ISO_DATE,
    multi_line: bool = False,
) -> ConversionResult:
    """Convert UTF-8 CSV files or folders like :func:`convert_lines`, but directly from the file scan.

    Every file is reported, including zero-byte files. A file fails if it has an unclosed quote or a name
    that Spark treats as hidden. ``date_format`` applies to the ``Date`` column. Records are not shuffled
    unless ``multi_line`` is set to allow line breaks inside quotes.
    """
    inputs_df = list_inputs(spark, csv_files).select(
        short_name(col("file_path")).alias("file_name"), "is_hidden"
    )
    require_unique_names(inputs_df, "file_name")
    with csv_records(spark, csv_files, multi_line, short_names=True) as (
        records,
        first_lines,
    ):
        parsed_df = parse_quake_lines(
            records, first_lines, date_format
        ).withColumnRenamed("is_unclosed", "is_unreadable")
        listing_df = inputs_df.withColumnRenamed("is_hidden", "is_unreadable")
        return _convert(
            parsed_df,
            listing_df,
            output_folder,
            targets,
            zone,
            may_be_scattered=multi_line,
        )


def convert_lines(
    lines: DataFrame,
    output_folder: str,
    targets: Sequence[Target] = ALL_OUTPUT_FORMATS,
    zone: str = "UTC",
) -> ConversionResult:
    """Write each file that passes a target's rules to ``<output_folder>/<file name>.<codec>.<format>``.

    The text is parsed once for all targets, and each target's files share one Spark write. An invalid
    file does not block the others. Nothing is published for it, and its dataset from any previous run
    is removed, so the folder always reflects the latest input. Records of valid files are repartitioned
    only if they are so fragmented in the landing table that the write would produce many small files.
    """
    parsed_df = parse_quake_lines(lines).withColumn("is_unreadable", lit(False))
    return _convert(
        parsed_df, None, output_folder, targets, zone, may_be_scattered=True
    )


def find_rejected_cells(lines: DataFrame) -> DataFrame:
    """Return every cell that causes its file to fail conversion, with the reason and the affected formats."""
    rules = build_conversion_rules()

    def build_error_expr(
        column: str, problem: str, cell: str, failure_exprs: Sequence[str]
    ) -> str:
        flags = ", ".join(
            f"{flag} AS fails_{name}" for name, flag in zip(rules, failure_exprs)
        )
        return f"struct({quote_text(column)} AS column_name, {problem} AS problem, {cell} AS cell, {flags})"

    quoted_names = [quote_name(field.name) for field in QUAKE.members]
    error_exprs = []
    for field, name in zip(QUAKE.members, quoted_names):
        failure_exprs = [
            rule.cell_fails(rule.schema.member(field.name)) for rule in rules.values()
        ]
        error_exprs.append(
            build_error_expr(
                field.key, f"problems.{name}", f"cells.{name}", failure_exprs
            )
        )
    extra_field_flags = [str(not rule.allows_surplus) for rule in rules.values()]
    error_exprs.append(
        build_error_expr(
            "*", "if(has_surplus, 'surplus', NULL)", "string(NULL)", extra_field_flags
        )
    )
    has_error = f"has_surplus OR coalesce({', '.join(f'problems.{name}' for name in quoted_names)}) IS NOT NULL"
    return (
        parse_quake_lines(lines)
        .selectExpr(
            "line_id",
            "file_name",
            f"inline(if({has_error}, array({', '.join(error_exprs)}), NULL))",
        )
        .filter("problem IS NOT NULL")
        .select(
            "line_id",
            "column_name",
            "file_name",
            "problem",
            "cell",
            "fails_avro",
            "fails_parquet",
        )
    )


def _convert(
    parsed_df: DataFrame,
    listing_df: DataFrame | None,
    output_folder: str,
    targets: Sequence[Target],
    zone: str,
    may_be_scattered: bool,
) -> ConversionResult:
    spark, targets = parsed_df.sparkSession, list(dict.fromkeys(targets))
    datasets = NamedDatasets(spark, output_folder)
    rules = {
        target.file_format: build_conversion_rules(zone)[target.file_format]
        for target in targets
    }
    checks = (rule.line_fails().alias(f"fails_{name}") for name, rule in rules.items())
    validated_df = parsed_df.select(
        "file_name", "line_no", "is_header", "is_unreadable", "parsed", *checks
    )

    with ExitStack() as stack:
        cached_df = stack.enter_context(cached(validated_df))
        file_status_df = cut_lineage(
            _validate_files(cached_df, listing_df, list(rules))
        )
        has_rows = f"records > 0 AND ({' OR '.join(f'to_{name}' for name in rules)})"
        totals = file_status_df.selectExpr(
            f"sum(if({has_rows}, records, 0)) AS records",
            f"sum(if({has_rows}, records - (pieces - 1) * {_MIN_RECORDS_PER_SPLIT}, 0)) < 0 AS is_scattered",
            *(f"any(to_{name}) AS any_{name}" for name in rules),
            *(f"any(to_{name} AND records = 0) AS empty_{name}" for name in rules),
        ).first()

        valid_files_df = file_status_df.filter(has_rows).select(
            "file_name", slot(col("file_name")), *(f"to_{n}" for n in rules)
        )
        # If this join shuffles, large blocks of a file's consecutive lines stay in the same partition.
        records = lookup_join(
            cached_df.filter("NOT is_header"),
            valid_files_df,
            ["file_name"],
            spread_by="line_no DIV 1000000",
        )
        if may_be_scattered and totals.is_scattered:
            records = stack.enter_context(
                cached(
                    sort_for_partitioned_write(
                        records, [SLOT_COLUMN, "line_no"], totals.records
                    )
                )
            )

        staging = stack.enter_context(Storage(spark).staging_folder(datasets.folder))
        active_targets = [
            target for target in targets if totals[f"any_{target.file_format}"]
        ]
        writes = []
        for name, rule in rules.items():
            output_df = records.filter(f"to_{name}").select(
                *rule.stored_columns(), SLOT_COLUMN
            )
            for target in (
                target for target in active_targets if target.file_format == name
            ):
                writer = dataset_writer(output_df, target, rule.schema).partitionBy(
                    SLOT_COLUMN
                )
                writes.append(partial(writer.save, f"{staging}/rows{target.suffix}"))
                if totals[f"empty_{name}"]:
                    writer = dataset_writer(
                        output_df.drop(SLOT_COLUMN).limit(0), target, rule.schema
                    )
                    writes.append(
                        partial(writer.save, f"{staging}/empty{target.suffix}")
                    )
        run_concurrently(spark, *writes)

        report_df = _build_report(file_status_df, targets)
        datasets.publish(_resolve_staged_datasets(report_df, staging))
    return ConversionResult(report_df.drop("records"), datasets, active_targets)


def _validate_files(
    validated_df: DataFrame, listing_df: DataFrame | None, formats: Sequence[str]
) -> DataFrame:
    """Return each file's record count, approximate partition count (``pieces``) and ``to_<format>`` validity flags."""
    checks_df = validated_df.drop("parsed").withColumn("task", spark_partition_id())
    if listing_df is not None:
        checks_df = checks_df.unionByName(listing_df, allowMissingColumns=True)
    flags = [
        bool_or(flag).alias(flag)
        for flag in ("is_header", "is_unreadable", *(f"fails_{n}" for n in formats))
    ]
    file_stats_df = checks_df.groupBy("file_name").agg(
        expr("count_if(NOT is_header) AS records"),
        expr("approx_count_distinct(task, 0.2) AS pieces"),
        *flags,
    )
    pass_conditions = {
        "avro": "records = 0 OR NOT fails_avro",
        "parquet": "is_header IS TRUE AND NOT fails_parquet",
    }
    status_exprs = (
        f"NOT is_unreadable AND ({pass_conditions[name]}) AS to_{name}"
        for name in formats
    )
    return file_stats_df.selectExpr("file_name", "records", "pieces", *status_exprs)


def _build_report(file_status_df: DataFrame, targets: Sequence[Target]) -> DataFrame:
    output_exprs = (
        f"""struct('{target.file_format}' AS file_format, '{target.codec}' AS codec,
            concat(file_name, '{target.suffix}') AS output_name, to_{target.file_format} AS converted)"""
        for target in targets
    )
    return file_status_df.selectExpr(
        "file_name", f"inline(array({', '.join(output_exprs)}))", "records"
    )


def _resolve_staged_datasets(report_df: DataFrame, staging: str) -> DataFrame:
    def build_staging_path(kind: str) -> Column:
        return concat_ws(".", lit(f"{staging}/{kind}"), "codec", "file_format")

    return report_df.select(
        "output_name",
        when(
            col("converted"), staged_path(build_staging_path("rows"), col("file_name"))
        ).alias("staged"),
        when(expr("converted AND records = 0"), build_staging_path("empty")).alias(
            "template"
        ),
    )
