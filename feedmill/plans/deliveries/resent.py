"""Detect duplicate files that were redelivered under a different name."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, expr, lit

from feedmill.operators.lookup import lookup_join
from feedmill.workspace import cut_lineage

_FILE_KEY_COLUMNS = ["feed", "file_name"]


def find_duplicate_files(
    feeds: Mapping[str, DataFrame], lines_per_block: int = 100_000
) -> DataFrame:
    """Return each file whose lines match, in order, those of a file in the same feed whose name sorts earlier.

    This avoids shuffling an entire file to one partition. A first pass computes a cheap, order-independent
    checksum, and only files with matching checksums become candidates. Each candidate line is then hashed
    with SHA-256 together with its rank in the file, and the hashes are combined. Ranks are computed by
    sorting within blocks of ``lines_per_block`` line numbers and adding the sizes of the preceding blocks.
    """
    lines = reduce(
        DataFrame.union,
        (
            df.select(
                lit(feed).alias("feed"), "file_name", "line_id", "line_no", "line"
            )
            for feed, df in feeds.items()
        ),
    ).withColumn("block", expr(f"line_no DIV {lines_per_block}"))
    blocks = cut_lineage(
        lines.groupBy(*_FILE_KEY_COLUMNS, "block").agg(
            count("*").alias("lines"), expr("bit_xor(xxhash64(line)) AS checksum")
        )
    )
    candidate_lines = lookup_join(
        lines,
        cut_lineage(_find_candidate_blocks(blocks)),
        [*_FILE_KEY_COLUMNS, "block"],
        spread_by="line_id",
    )

    rank_expr = "lines_before + row_number() OVER (PARTITION BY feed, file_name, block ORDER BY line_no, line_id)"
    xor_exprs = ", ".join(
        f"bit_xor(bigint(conv(substring(digest, {start}, 15), 16, 10)))"
        for start in (1, 16, 31, 46)
    )
    file_hashes = cut_lineage(
        candidate_lines.withColumn("line", expr("unhex(sha2(line, 256))"))
        .selectExpr(
            *_FILE_KEY_COLUMNS,
            f"sha2(concat(line, binary(string({rank_expr}))), 256) AS digest",
        )
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(count("*").alias("line_count"), expr(f"array({xor_exprs}) AS content"))
    )
    join_keys = ["feed", "line_count", "content"]
    originals = file_hashes.groupBy(*join_keys).agg(
        F.min("file_name").alias("original_name")
    )
    duplicates = file_hashes.join(originals.hint("merge"), join_keys).filter(
        "file_name != original_name"
    )
    return duplicates.select(*_FILE_KEY_COLUMNS, "original_name", "line_count")


def _find_candidate_blocks(blocks: DataFrame) -> DataFrame:
    """Return the blocks of files with matching line counts and checksums, with each ``lines_before`` offset."""
    join_keys = ["feed", "line_count", "checksum"]
    files = blocks.groupBy(*_FILE_KEY_COLUMNS).agg(
        F.sum("lines").alias("line_count"), bit_xor("checksum").alias("checksum")
    )
    candidates = files.join(
        files.groupBy(*join_keys).count().filter("count > 1").hint("merge"),
        join_keys,
        "left_semi",
    )
    return blocks.join(
        candidates.hint("merge"), _FILE_KEY_COLUMNS, "left_semi"
    ).selectExpr(
        *_FILE_KEY_COLUMNS,
        "block",
        "sum(lines) OVER (PARTITION BY feed, file_name ORDER BY block) - lines AS lines_before",
    )
