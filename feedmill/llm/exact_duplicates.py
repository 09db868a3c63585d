"""Exact deduplication by progressive refinement, using only built-in expressions.

Documents are grouped by length and then by prefix hash. Only those that match another document on
both are reread to compute a SHA-256 of their full content. Every aggregation is a count or a minimum
over narrow rows, so map-side aggregation shrinks large duplicate groups before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from feedmill.llm.corpus import (
    WHITESPACE,
    max_row_by_json,
    text_or_empty,
    semi_join_ids,
    anti_join_ids,
)
from feedmill.operators.lookup import lookup_join
from feedmill.workspace import Stage, scratch_tables, stage_table

PREFIX_CHARACTERS = 256


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace to normalize ``text`` for comparison."""
    for character in WHITESPACE:
        text = replace(text, lit(character))
    return text


def exact_duplicates(
    docs: DataFrame,
    carry: Mapping[str, Column] | None = None,
    prefix_characters: int = PREFIX_CHARACTERS,
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    Texts are compared ignoring ASCII whitespace, so null, empty and blank texts form one group.
    The row with the most code points is kept, with ties broken by the smallest id (nulls last).
    Identical rows and rows that share an id are counted separately, and exactly one row per group is kept.
    Empty input returns no rows. ``carry`` maps extra output column names to expressions over ``docs``.
    """
    passthrough = struct(
        "doc_id", *(value.alias(name) for name, value in (carry or {}).items())
    ).alias("carried")
    classified = _classify_candidates(docs, prefix_characters, passthrough)
    unique_docs = anti_join_ids(docs, classified).select(
        passthrough, "doc_id", lit(1), lit(True)
    )
    result = classified.select("carried", "keep_id", "group_size", "kept").union(
        unique_docs
    )
    extra_cols = (col("carried")[name].alias(name) for name in carry or {})
    return result.select("carried.doc_id", "keep_id", "group_size", "kept", *extra_cols)


def drop_exact_duplicates(
    docs: DataFrame, prefix_characters: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Return the rows that :func:`exact_duplicates` keeps, with all their columns."""
    classified = _classify_candidates(docs, prefix_characters)
    dropped = classified.filter("NOT kept")
    # Kept rows that share an id with a dropped row must be matched by content.
    id_conflicts = stage_table(
        semi_join_ids(classified.filter("kept"), dropped), "contested-ids"
    )
    if id_conflicts.isEmpty():
        return anti_join_ids(docs, dropped)
    conflicting_docs = semi_join_ids(docs, id_conflicts).select(
        struct(*_fingerprint_columns()).alias("identity"), struct("*").alias("row")
    )
    kept_fingerprints = id_conflicts.selectExpr(
        "struct(doc_id, characters, digest) AS identity"
    )
    deduplicated = (
        conflicting_docs.join(kept_fingerprints, "identity", "left_semi")
        .groupBy("identity")
        .agg(max_row_by_json())
    )
    return anti_join_ids(docs, dropped).union(deduplicated.select("row.*"))


def _fingerprint_columns() -> list[Column]:
    digest = unhex(sha2(remove_whitespace(text_or_empty()), 256))
    return [
        col("doc_id"),
        length(text_or_empty()).alias("characters"),
        digest.alias("digest"),
    ]


def _classify_candidates(
    docs: DataFrame, prefix_characters: int, *passthrough_cols: Column
) -> DataFrame:
    """Return a staged table that marks every row with a candidate duplicate's id as kept or dropped."""
    with scratch_tables(docs.sparkSession, "exact-duplicates") as stage:
        candidates = semi_join_ids(
            docs, _find_candidate_ids(docs, prefix_characters, stage)
        )
        hashed = stage(
            candidates.select(
                *_fingerprint_columns(),
                *passthrough_cols,
                monotonically_increasing_id().alias("serial"),
            )
        )
        sort_key = expr(
            "struct(-characters AS brevity, isnull(doc_id) AS has_no_id, doc_id, serial)"
        )
        groups = stage(
            hashed.groupBy("digest").agg(
                count("*").alias("group_size"), F.min(sort_key).alias("best")
            )
        )
        classified = hashed.join(groups, "digest").selectExpr(
            "* EXCEPT (serial, best)",
            "best.doc_id AS keep_id",
            "serial = best.serial AS kept",
        )
        return stage_table(classified, "exact-verdicts")


def _find_candidate_ids(
    docs: DataFrame, prefix_characters: int, stage: Stage
) -> DataFrame:
    normalized = docs.select(
        "doc_id", remove_whitespace(text_or_empty()).alias("content")
    )
    prefix_hash = xxhash64(substring("content", 1, prefix_characters))
    signatures = stage(
        normalized.select(
            "doc_id",
            octet_length("content").alias("length"),
            prefix_hash.alias("prefix"),
        )
    )
    singleton_lengths = stage(
        signatures.groupBy("length").count().filter("count = 1").select("length")
    )
    same_length = lookup_join(
        signatures, singleton_lengths, ["length"], "doc_id", "left_anti"
    )
    same_prefix = stage(
        same_length.groupBy("length", "prefix").count().filter("count > 1")
    )
    return stage(
        same_length.join(same_prefix, ["length", "prefix"], "left_semi").select(
            "doc_id"
        )
    )
