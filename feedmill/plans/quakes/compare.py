"""Validate and reconcile a conversion's output datasets by reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit

from feedmill.formats import CODECS
from feedmill.functions.times import to_utc_ntz
from feedmill.plans.quakes.convert import ConversionResult
from feedmill.sources.datasets import SOURCE_PATH, list_files


def describe_outputs(conversion: ConversionResult) -> DataFrame:
    """Return the conversion report with each dataset's row count, latitude checksum and size (null on failure)."""
    spark = conversion.report.sparkSession
    files_df = list_files(
        spark,
        [path for file_format in CODECS for path in conversion.paths(file_format)],
    )
    for file_format in CODECS:
        grouped_by_file = conversion.read_stored(file_format).groupBy(
            expr(f"{SOURCE_PATH} AS file_path")
        )
        file_stats_df = grouped_by_file.agg(
            count("*").alias("rows"), F.sum("Latitude").alias("total")
        )
        files_df = files_df.unionByName(file_stats_df, allowMissingColumns=True)
    output_stats_df = files_df.groupBy(
        conversion.datasets.name_of("file_path").alias("output_name")
    ).agg(
        expr("coalesce(sum(rows), 0) AS row_count"),
        F.sum("total").alias("total"),
        F.sum("size_bytes").alias("size"),
    )
    return conversion.report.join(
        output_stats_df.hint("merge"), "output_name", "left"
    ).selectExpr(
        *conversion.report.columns,
        "row_count",
        "cast(if(converted, coalesce(total, 0), NULL) AS decimal(20,3)) AS latitude_sum",
        "size AS size_bytes",
    )


def reconcile_formats(conversion: ConversionResult) -> DataFrame:
    """Match each file's Avro and Parquet rows one-to-one, and count the matched and unmatched rows.

    The conversion must have exactly one target per format.
    """
    avro_df = conversion.read("avro").withColumn(
        "UTC_Date", to_utc_ntz(col("UTC_Date"))
    )
    parquet_df = conversion.read("parquet")
    counts_df = (
        avro_df.withColumn("is_avro", lit(True))
        .unionByName(parquet_df.withColumn("is_avro", lit(False)))
        .groupBy(*avro_df.columns)
        .agg(
            expr("count_if(is_avro) AS in_avro"),
            expr("count_if(NOT is_avro) AS in_parquet"),
        )
        .groupBy("file_name")
        .agg(
            F.sum("in_avro").alias("in_avro"),
            F.sum("in_parquet").alias("in_parquet"),
            F.sum(least("in_avro", "in_parquet")).alias("in_both"),
        )
    )
    file_status_df = conversion.report.groupBy("file_name").agg(
        expr("any(converted AND file_format = 'avro') AS has_avro"),
        expr("any(converted AND file_format = 'parquet') AS has_parquet"),
    )
    return (
        file_status_df.join(counts_df.hint("merge"), "file_name", "left")
        .selectExpr(
            "file_name",
            "if(has_avro, coalesce(in_avro, 0), NULL) AS avro_rows",
            "if(has_parquet, coalesce(in_parquet, 0), NULL) AS parquet_rows",
            "if(has_avro AND has_parquet, coalesce(in_both, 0), NULL) AS matched_rows",
        )
        .selectExpr(
            "*",
            "avro_rows - matched_rows AS avro_only",
            "parquet_rows - matched_rows AS parquet_only",
        )
    )
