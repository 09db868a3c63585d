"""Benchmark file formats and compression codecs on real data to help choose between them."""

from __future__ import annotations

import time
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from feedmill.formats import ALL_OUTPUT_FORMATS, Target
from feedmill.plans.quakes.convert import build_conversion_rules, parse_quake_lines
from feedmill.plans.quakes.samples import SAMPLE_PERCENTS, sample_bucket_expr
from feedmill.sinks.datasets import dataset_writer
from feedmill.sources.datasets import read_dataset
from feedmill.storage import Storage, require_path
from feedmill.workspace import cached, cut_lineage

# In smaller files, header and footer overhead would outweigh the differences between codecs.
_MIN_ROWS_PER_FILE = 10_000
_MEASUREMENT_SCHEMA = pa.schema(
    {
        "sample_percent": pa.int32(),
        "file_format": pa.string(),
        "codec": pa.string(),
        "row_count": pa.int64(),
        "write_seconds": pa.float64(),
        "read_seconds": pa.float64(),
        "size_bytes": pa.int64(),
    }
)


def benchmark_codecs(
    lines_df: DataFrame,
    work_folder: str,
    percents: Sequence[int] = (*SAMPLE_PERCENTS, 100),
    targets: Sequence[Target] = ALL_OUTPUT_FORMATS,
    seed: int = 42,
) -> DataFrame:
    """Measure write time, read time and output size for every target at every sample size.

    All targets write the same rows: the records that pass the Avro conversion rules, parsed up front so
    that only encoding and decoding are timed. Each format uses the column types of its own conversion.
    Trials run sequentially to avoid resource contention. Each timing includes the fixed overhead of a
    Spark job, so codec speed differences only show on samples of millions of rows. ``size_ratio`` is
    relative to the largest output for the same sample, and rank 1 is that sample's smallest or fastest.
    """
    spark = lines_df.sparkSession
    rules = build_conversion_rules()
    storage, work_folder = Storage(spark), require_path(work_folder, "work folder")
    is_complete = " AND ".join(
        f"parsed.{field.name} IS NOT NULL" for field in rules["avro"].schema.members
    )
    valid_df = parse_quake_lines(lines_df).filter(f"NOT is_header AND {is_complete}")
    format_structs = (
        struct(*rule.stored_columns()).alias(file_format)
        for file_format, rule in rules.items()
    )
    records_df = cut_lineage(
        valid_df.select(*format_structs, expr(f"{sample_bucket_expr(seed)} AS ticket"))
    )

    def run_trial(sample_df: DataFrame, target: Target) -> tuple[float, float, int]:
        with storage.staging_folder(work_folder) as folder:
            path = f"{folder}/sample{target.suffix}"
            schema = rules[target.file_format].schema
            write_start = time.perf_counter()
            dataset_writer(
                sample_df.select(f"{target.file_format}.*"), target, schema
            ).save(path)
            write_end = time.perf_counter()
            read_dataset(spark, path, schema, target.file_format).write.save(
                format="noop", mode="append"
            )
            return (
                write_end - write_start,
                time.perf_counter() - write_end,
                storage.size(path),
            )

    measurements = []
    record_count = records_df.count()
    for percent in percents:
        max_files = max(record_count * percent // 100 // _MIN_ROWS_PER_FILE, 1)
        with cached(
            records_df.filter(f"ticket < {percent}").drop("ticket").coalesce(max_files)
        ) as sample_df:
            row_count = sample_df.count()
            # Warm up each format once so that class loading is excluded from the timings.
            for target in (
                ()
                if measurements
                else {target.file_format: target for target in targets}.values()
            ):
                run_trial(sample_df, target)
            for target in targets:
                measurements.append(
                    (
                        percent,
                        target.file_format,
                        target.codec,
                        row_count,
                        *run_trial(sample_df, target),
                    )
                )

    def rank_expr(metric: str) -> str:
        return f"rank() OVER (PARTITION BY sample_percent ORDER BY {metric})"

    return spark.createDataFrame(
        pa.table(list(zip(*measurements)), schema=_MEASUREMENT_SCHEMA)
    ).selectExpr(
        "*",
        "try_divide(size_bytes, row_count) AS bytes_per_row",
        "size_bytes / max(size_bytes) OVER (PARTITION BY sample_percent) AS size_ratio",
        f"{rank_expr('size_bytes')} AS size_rank",
        f"{rank_expr('write_seconds')} AS write_rank",
        f"{rank_expr('read_seconds')} AS read_rank",
    )
