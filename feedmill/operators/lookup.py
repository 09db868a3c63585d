"""Skew-tolerant many-to-one joins against a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr, greatest, lit

from feedmill.workspace import cut_lineage

BROADCAST_LIMIT_BYTES = 64 << 20

# A hot key holds more than 1 / _TARGET_SPLITS of all rows, so there are fewer than _TARGET_SPLITS hot keys.
_TARGET_SPLITS = 10_000
_MIN_ROWS_PER_SPLIT = 100


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must be stored or checkpointed because it is read twice.

    If the lookup's estimated size is within ``broadcast_limit``, it is broadcast and ``df`` is not
    shuffled. Otherwise both sides are shuffled, and hot keys are salted across several tasks using
    the ``spread_by`` expression. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = list(on)
    if _size_in_bytes(lookup_df) <= broadcast_limit:
        return df.join(broadcast(lookup_df), keys, how)

    hot_keys_df = broadcast(_find_hot_keys(df, keys))
    num_salts = "coalesce(_salts, 1)"
    salted_df = df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", expr(f"pmod(xxhash64({spread_by}), {num_salts})")
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", expr(f"explode(sequence(0L, {num_salts} - 1))")
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _size_in_bytes(df: DataFrame) -> int:
    """Return the size of the rows serialised as JSON, which approximates their size in a hash table."""
    return df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[
        0
    ]


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hot keys, with the number of salt buckets for each in ``_salts``."""
    counts_df = df.groupBy(*keys).agg(count("*").alias("_rows"))
    split_size = counts_df.agg(
        greatest(F.sum("_rows") / _TARGET_SPLITS, lit(_MIN_ROWS_PER_SPLIT))
    ).scalar()
    return cut_lineage(
        counts_df.select(*keys, ceil(col("_rows") / split_size).alias("_salts")).filter(
            "_salts > 1"
        )
    )
