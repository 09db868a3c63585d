"""Randomly sample CSV files to produce inputs of different sizes for codec benchmarks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, expr

from feedmill.functions.draws import seeded_randint
from feedmill.operators.csv_scan import extract_csv_headers
from feedmill.operators.lookup import lookup_join
from feedmill.sinks.named import SLOT_COLUMN, NamedDatasets, slot
from feedmill.workspace import cached, cut_lineage

# Sample sizes used for codec benchmarks, in addition to the full file.
SAMPLE_PERCENTS = (1, 10, 25, 50)

_LINES_PER_PART = 1_000_000
_SAMPLE_NAME_EXPR = r"concat(regexp_replace(file_name, '\\.csv\\z', ''), '_', sample_percent, 'pct.csv')"


def sample_bucket_expr(seed: int) -> str:
    """Return Spark SQL for a line's bucket (0-99). A sample includes lines whose bucket is below its percentage."""
    return seeded_randint(100, seed, "sample", "line_id")


def write_samples(
    lines: DataFrame,
    output_folder: str,
    percents: Sequence[int] = SAMPLE_PERCENTS,
    seed: int = 42,
) -> DataFrame:
    """Write a sample of each file at each percentage, and return the sampled records.

    A sample is written to ``<file name without .csv>_<percent>pct.csv``, with the source's header.
    A sample with millions of lines is a folder of part files. Smaller samples are subsets of larger ones.
    """
    spark = lines.sparkSession
    datasets = NamedDatasets(spark, output_folder)
    percents_expr = f"explode(array({', '.join(str(int(percent)) for percent in set(percents))})) AS sample_percent"
    headers_df = cut_lineage(
        extract_csv_headers(lines).select(
            "file_name", "header_id", "header_no", "header_line"
        )
    )
    sampled_df = (
        lookup_join(
            lines,
            headers_df.select("file_name", "header_id"),
            ["file_name"],
            spread_by="line_id",
        )
        .filter("line != '' AND line_id != header_id")
        .selectExpr("*", percents_expr)
        .filter(f"{sample_bucket_expr(seed)} < sample_percent")
    )

    # Each task writes one file per sample, so every partition holding part of a sample needs its own header.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, lines.count() // _LINES_PER_PART
    )
    partition_expr = f"pmod(hash(file_name, sample_percent, line_no DIV {_LINES_PER_PART}), {num_partitions}) AS task"
    with cached(
        sampled_df.selectExpr(
            "file_name", "sample_percent", partition_expr, "line_no", "line"
        )
    ) as records:
        first_parts_df = headers_df.selectExpr(
            "file_name", "header_no AS line_no", percents_expr
        )
        parts_df = first_parts_df.selectExpr(
            "file_name", "sample_percent", partition_expr
        ).union(records.drop("line_no", "line"))
        part_headers_df = parts_df.distinct().join(
            headers_df.selectExpr("file_name", "header_line AS line").hint("merge"),
            "file_name",
        )
        partitioned_df = (
            records.unionByName(part_headers_df, allowMissingColumns=True)
            .select("*", slot(expr(_SAMPLE_NAME_EXPR)))
            .repartitionById(num_partitions, "task")
            .sortWithinPartitions(SLOT_COLUMN, asc_nulls_first("line_no"))
        )
        sample_names_df = first_parts_df.selectExpr(_SAMPLE_NAME_EXPR).distinct()
        datasets.write_texts(
            partitioned_df.select(SLOT_COLUMN, "line").write, sample_names_df
        )
    return sampled_df.selectExpr(
        "sample_percent",
        "line_id",
        "file_name",
        f"{_SAMPLE_NAME_EXPR} AS sample_name",
        "line",
    )
