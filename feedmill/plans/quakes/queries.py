"""Earthquake jobs over the ``quake_lines`` and ``quake_reports`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.formats import ALL_OUTPUT_FORMATS, Target
from feedmill.functions.text import MISSING_MARKERS
from feedmill.operators.csv_scan import infer_column_types, scan_csv
from feedmill.operators.ordering import split_by_arrival
from feedmill.plans.quakes import catalog, reports
from feedmill.plans.quakes.benchmark import benchmark_codecs
from feedmill.plans.quakes.compare import describe_outputs, reconcile_formats
from feedmill.plans.quakes.convert import (
    ConversionResult,
    convert_lines,
    find_rejected_cells,
)
from feedmill.plans.quakes.samples import write_samples
from feedmill.schemas.quakes import QUAKE
from feedmill.sources.tables import read_repartitioned, read_table
from feedmill.workspace import create_run_folder

_COLUMNS = (
    "file_name",
    "utc_date",
    "profundity",
    "magnitude",
    "local_date",
    "local_hour",
    "place",
    "latitude",
    "longitude",
)
_AVRO = Target("avro", "snappy")
_PARQUET = Target("parquet", "SNAPPY")


def quake_csv_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Return the schema's columns for every CSV record as strings, regardless of each file's column order."""
    return scan_csv(_lines(spark, tables), QUAKE).toDF(*_COLUMNS)


def quake_csv_scan_nullable(spark: SparkSession, tables: str) -> DataFrame:
    """Scan like :func:`quake_csv_scan`, reading missing-value markers such as ``NA`` or an empty cell as null."""
    return scan_csv(_lines(spark, tables), QUAKE, MISSING_MARKERS).toDF(*_COLUMNS)


def quake_csv_column_types(spark: SparkSession, tables: str) -> DataFrame:
    """Report the inferred type and missing values for each column of each CSV file."""
    return infer_column_types(read_repartitioned(spark, tables, "quake_lines"))


def quake_rejected_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Return every cell that causes its file to fail Avro or Parquet conversion."""
    return find_rejected_cells(read_repartitioned(spark, tables, "quake_lines"))


def quake_csv_to_avro(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each CSV file to Avro, and return the rows of the files that passed validation."""
    return _convert_and_read_rows(spark, tables, _AVRO)


def quake_csv_to_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each CSV file to Parquet, and return the rows of the files that passed validation."""
    return _convert_and_read_rows(spark, tables, _PARQUET)


def quake_format_codec_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each CSV file to all seven format and codec pairs, and describe every output."""
    return describe_outputs(_convert(spark, tables, *ALL_OUTPUT_FORMATS))


def quake_format_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each CSV file to both formats, and count the rows that match between the two outputs."""
    return reconcile_formats(_convert(spark, tables, _AVRO, _PARQUET))


def quake_sample_inputs(spark: SparkSession, tables: str) -> DataFrame:
    """Write the 1, 10, 25 and 50 percent samples of each CSV file, and return the sampled records."""
    return write_samples(
        _lines(spark, tables), create_run_folder(spark, "quake-samples")
    )


def quake_codec_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Measure write time, read time and output size for the seven format and codec pairs at five input sizes."""
    return benchmark_codecs(
        read_repartitioned(spark, tables, "quake_lines"),
        create_run_folder(spark, "codec-trials"),
    )


def quake_tolerant_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load valid reports into a typed table, quarantine invalid ones, and return the table."""
    folder = create_run_folder(spark, "quake-reports")
    reports.load_reports(
        _read_reports(spark, tables), f"{folder}/reports", f"{folder}/quarantine"
    )
    return reports.read_loaded_reports(spark, f"{folder}/reports").drop(
        "issued_at", "utc_year"
    )


def quake_typed_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Return each report's times and coordinates in both their Avro and Parquet representations."""
    return reports.cast_cells_per_format(_read_reports(spark, tables))


def quake_local_offset_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count reports by year and by the offset between local time and UTC."""
    return reports.audit_local_offsets(_read_reports(spark, tables))


def quake_catalog_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert report batches in arrival order into a catalog with one row per quake."""
    quake_catalog = catalog.QuakeCatalog(
        spark, create_run_folder(spark, "quake-catalog")
    )
    for batch_id, batch_df in split_by_arrival(
        _read_reports(spark, tables), "report_id"
    ).items():
        quake_catalog.merge(batch_id, batch_df)
    return quake_catalog.read()


def quake_magnitude_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Return the quake count, maximum magnitude and mean depth per year and one-degree grid cell."""
    return catalog.build_magnitude_grid(
        catalog.get_latest_quakes(_read_reports(spark, tables))
    )


def quake_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each quake to an aftershock sequence by transitively linking nearby quakes."""
    return catalog.assign_aftershock_sequences(
        catalog.get_latest_quakes(_read_reports(spark, tables))
    )


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "quake_lines")


def _read_reports(spark: SparkSession, tables: str) -> DataFrame:
    return read_repartitioned(spark, tables, "quake_reports")


def _convert(spark: SparkSession, tables: str, *targets: Target) -> ConversionResult:
    return convert_lines(
        _lines(spark, tables), create_run_folder(spark, "quake-conversion"), targets
    )


def _convert_and_read_rows(
    spark: SparkSession, tables: str, target: Target
) -> DataFrame:
    converted_df = _convert(spark, tables, target).read(target.file_format)
    return converted_df.toDF(*_COLUMNS).withColumnRenamed("local_hour", "hour_millis")
