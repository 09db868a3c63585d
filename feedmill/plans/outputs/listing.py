"""Parse and summarise a storage listing (``file_path``, ``size_bytes``, ``modified_at``) by file name.

A *shard* is named ``<dataset>-NNNNN-of-MMMMM.avro`` or ``.parquet``, where NNNNN is its zero-based index
and MMMMM is the shard count. A *conversion* is named ``<input>.csv.<codec>.<format>``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if, expr, max_by

from feedmill.formats import ALL_OUTPUT_FORMATS
from feedmill.functions.sql_text import quote_text
from feedmill.messages import ENGAGEMENT_ENTITY, IMPLEMENT_ENTITY, VEHICLE_ENTITY

# Maps each dataset name prefix to its data entity.
_ENTITY_BY_PREFIX = {
    "vehicletelemetry_": VEHICLE_ENTITY,
    "sensors_": IMPLEMENT_ENTITY,
    "fan_engagement": ENGAGEMENT_ENTITY,
}
_SHARD_SUFFIX_PATTERN = quote_text(r"-[0-9]{5}-of-[0-9]{5}\.(?:avro|parquet)\z")
_CONVERSION_SUFFIX_PATTERN = quote_text(
    rf"\.csv(?:{'|'.join(re.escape(target.suffix) for target in ALL_OUTPUT_FORMATS)})\z"
)


def with_entity(files_df: DataFrame) -> DataFrame:
    """Add a ``data_entity`` column, which is null for files that are not shards."""
    name_expr = "substring_index(file_path, '/', -1)"
    cases = " ".join(
        f"WHEN startswith({name_expr}, '{prefix}') THEN '{entity}'"
        for prefix, entity in _ENTITY_BY_PREFIX.items()
    )
    return files_df.selectExpr(
        "*",
        f"CASE WHEN file_path NOT RLIKE {_SHARD_SUFFIX_PATTERN} THEN NULL {cases} END AS data_entity",
    )


def shards(files_df: DataFrame) -> DataFrame:
    """Filter the listing to shards and add their ``data_entity``, ``dataset``, ``number`` and ``total``."""
    suffix_expr = "substring_index(file_path, '-', -3)"
    return (
        with_entity(files_df)
        .filter("data_entity IS NOT NULL")
        .selectExpr(
            "*",
            f"left(file_path, length(file_path) - length({suffix_expr}) - 1) AS dataset",
            f"try_cast(substring({suffix_expr}, 1, 5) AS int) AS number",
            f"try_cast(substring({suffix_expr}, 10, 5) AS int) AS total",
        )
    )


def check_dataset_completeness(files_df: DataFrame) -> DataFrame:
    """Return one row per dataset with its totals and a ``problem`` column, which is null if it is complete.

    ``problem`` is the first match among ``mixed_totals``, ``wrong_shards`` and ``empty_shard``.
    Shard numbers have five digits, which bounds the size of the set collected for each ``total``.
    """
    shard_stats_df = (
        shards(files_df)
        .groupBy("dataset", "data_entity", "total")
        .agg(
            count("*").alias("shards"),
            collect_set("number").alias("numbers"),
            F.sum("size_bytes").alias("bytes"),
            F.min("size_bytes").alias("smallest"),
            F.max("modified_at").alias("modified_at"),
        )
    )
    # The dataset name determines the entity. Grouping by both would add a shuffle to downstream joins on dataset.
    datasets_df = shard_stats_df.groupBy("dataset").agg(
        F.max("data_entity").alias("data_entity"),
        count("*").alias("totals"),
        F.sum("shards").alias("shard_count"),
        F.max("total").alias("expected_count"),
        max_by("numbers", "total").alias("numbers"),
        F.sum("bytes").alias("total_bytes"),
        F.min("smallest").alias("smallest"),
        F.max("modified_at").alias("modified_at"),
    )
    problem_expr = """CASE
        WHEN totals > 1 THEN 'mixed_totals'
        WHEN shard_count != expected_count OR size(numbers) != expected_count OR array_max(numbers) >= expected_count
            THEN 'wrong_shards'
        WHEN smallest <= 0 THEN 'empty_shard'
    END"""
    return datasets_df.selectExpr(
        "* EXCEPT (totals, numbers, smallest)",
        f"{problem_expr} AS problem",
        "array_except(sequence(0, expected_count), array_append(numbers, expected_count)) AS missing_numbers",
    )


def summarise_codec_sizes(files_df: DataFrame) -> DataFrame:
    """Summarise each format and codec: file count, size relative to uncompressed, and how often it was smallest.

    An input has at most one conversion per target, so each window partition holds at most seven rows.
    """
    suffix_expr = "substring_index(file_path, '.', -2)"
    conversions_df = files_df.filter(
        f"file_path RLIKE {_CONVERSION_SUFFIX_PATTERN}"
    ).selectExpr(
        f"left(file_path, length(file_path) - length({suffix_expr})) AS input",
        f"substring_index({suffix_expr}, '.', 1) AS codec",
        "substring_index(file_path, '.', -1) AS file_format",
        "size_bytes",
    )

    def baseline_size_expr(codec: str) -> str:
        return f"max(if(codec = '{codec}' AND size_bytes > 0, size_bytes, NULL)) OVER (PARTITION BY input)"

    comparison_df = conversions_df.selectExpr(
        "*",
        f"if(file_format = 'avro', {baseline_size_expr('null')}, {baseline_size_expr('NONE')}) AS baseline",
        "size_bytes = min(size_bytes) OVER (PARTITION BY input) AS is_smallest",
    )
    return comparison_df.groupBy("file_format", "codec").agg(
        count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        expr(
            "sum(if(baseline IS NULL, NULL, size_bytes)) / sum(baseline) AS size_ratio"
        ),
        count_if("is_smallest").alias("smallest_count"),
    )
