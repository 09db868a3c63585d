"""Helpers for deduplicating and filtering documents by id while avoiding shuffles of their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from feedmill.workspace import stage_table

WHITESPACE = " \t\n\v\f\r"

MOST_BROADCAST_IDS = 2_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD, for character-level processing."""
    return make_valid_utf8(text_or_empty())


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with a non-null ``text``. Rows with a null id are dropped."""
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return deduplicate_by_id(texts.filter("doc_id IS NOT NULL"))


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Deduplicate on non-null ``key`` values using :func:`max_row_by_json`. Only duplicates are shuffled in full."""
    counts = df.groupBy(key).agg(F.count("*").alias("rows"))
    duplicate_ids = counts.filter((col("rows") > 1) & col(key).isNotNull()).select(key)
    if not duplicate_ids.count():
        return df
    duplicate_ids = stage_table(duplicate_ids, "repeated-ids")
    duplicate_rows = semi_join_ids(df, duplicate_ids, key).select(
        key, struct("*").alias("row")
    )
    return anti_join_ids(df, duplicate_ids, key).union(
        duplicate_rows.groupBy(key).agg(max_row_by_json()).select("row.*")
    )


def max_row_by_json() -> Column:
    """Select each group's ``row`` struct with the greatest JSON string, a tie-break independent of row order."""
    return max_by("row", to_json("row")).alias("row")


def semi_join_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose ``key`` is in the staged table ``ids``, using null-safe equality."""
    return _filter_by_ids(df, ids, key, "left_semi")


def anti_join_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose ``key`` is not in ``ids``, the complement of :func:`semi_join_ids`."""
    return _filter_by_ids(df, ids, key, "left_anti")


def _filter_by_ids(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    """Count ``ids``, then use a broadcast join if they fit, or a shuffle hash join to avoid sorting wide rows."""
    ids = ids.select(col(key).alias("wanted"))
    count, non_null_count = ids.selectExpr("count(*)", "count(wanted)").first()
    ids = ids.hint("broadcast" if count <= MOST_BROADCAST_IDS else "shuffle_hash")
    # Plain equality lets Spark store the ids in a compact hash table of longs.
    return df.join(
        ids,
        (
            df[key] == ids["wanted"]
            if count == non_null_count
            else df[key].eqNullSafe(ids["wanted"])
        ),
        how,
    )
