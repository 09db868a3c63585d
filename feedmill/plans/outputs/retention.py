"""Identify files from previous runs that are eligible for deletion. This module does not delete anything."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, regexp_replace, regexp_substr

from feedmill.functions.times import as_utc, timestamp_literal
from feedmill.plans.outputs.listing import shards
from feedmill.sources.listing import list_inputs
from feedmill.storage import SUPERSEDED, Storage, escape_glob, require_path

_TEMP_SUFFIX = ".tmp"


def find_removable_files(files_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``file_path``, ``dataset``, ``reason`` and ``size_bytes`` for removable files older than ``cutoff``.

    A *version* is the set of a dataset's shards with the same ``total``. It is ``expired`` once the same
    folder holds a newer complete version of the same entity, so a folder's latest complete output is always
    retained. A temporary shard left by an unfinished write is ``abandoned``.
    """
    shards_df = shards(files_df).withColumn(
        "folder", regexp_replace("dataset", r"[^/]*\z", "")
    )
    versions_df = shards_df.groupBy("folder", "data_entity", "dataset", "total").agg(
        F.max("modified_at").alias("version_time"),
        expr(
            """count(*) = total AND count(DISTINCT number) = total AND max(number) < total AND min(size_bytes) > 0
               AS is_complete"""
        ),
    )
    latest_df = (
        versions_df.filter("is_complete")
        .groupBy("folder", "data_entity")
        .agg(F.max("version_time").alias("newest"))
    )
    expired_versions_df = versions_df.join(
        latest_df.hint("merge"), ["folder", "data_entity"]
    ).filter(col("version_time") < least("newest", timestamp_literal(cutoff)))
    expired_shards_df = shards_df.join(
        expired_versions_df.hint("merge"), ["dataset", "total"], "left_semi"
    )

    old_files_df = files_df.filter(col("modified_at") < timestamp_literal(cutoff))
    final_path = expr(f"left(file_path, length(file_path) - {len(_TEMP_SUFFIX)})")
    abandoned_shards_df = shards(
        old_files_df.filter(col("file_path").endswith(_TEMP_SUFFIX)).withColumn(
            "file_path", final_path
        )
    )
    return expired_shards_df.selectExpr(
        "file_path", "dataset", "'expired' AS reason", "size_bytes"
    ).union(
        abandoned_shards_df.selectExpr(
            f"file_path || '{_TEMP_SUFFIX}'", "dataset", "'abandoned'", "size_bytes"
        )
    )


def find_superseded_files(
    spark: SparkSession, folder: str, cutoff: datetime
) -> DataFrame:
    """Return ``file_path`` and ``size_bytes`` for files that reruns replaced directly in ``folder`` before ``cutoff``.

    Replaced files are archived under ``_superseded``, in folders named with the replacement timestamp.
    """
    superseded_paths = Storage(spark).matches(
        f"{escape_glob(require_path(folder, 'output folder'))}/{SUPERSEDED}"
    )
    replaced_at = regexp_substr(
        "relative_path", lit(r"\A[0-9]{8}T[0-9]{6}(?=-[0-9a-f]{8}/)")
    )
    files_df = list_inputs(spark, [escape_glob(path) for path in superseded_paths])
    return files_df.filter(replaced_at < f"{as_utc(cutoff):%Y%m%dT%H%M%S}").select(
        "file_path", "size_bytes"
    )
