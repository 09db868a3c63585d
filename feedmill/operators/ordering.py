"""Order-dependent operators that stay parallel under heavy key skew.

A window partitioned by a hot key runs in a single task. These operators first process bounded
slices of the sort order, then combine the slices using a few summary rows from each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from feedmill.workspace import compute_task_count

_BAND_BITS = 16


def sort_for_partitioned_write(
    df: DataFrame, order_by: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition and sort about ``row_count`` rows for a write partitioned by a prefix of ``order_by``.

    A small output partition gets one file, and a large one is split across many tasks. The task count is
    based on rows, because such a write spends as much time opening files as writing bytes.
    """
    return df.repartitionByRange(
        compute_task_count(df.sparkSession, row_count), *order_by
    ).sortWithinPartitions(*order_by)


def assign_range_slices(df: DataFrame, *order_by: str) -> DataFrame:
    """Split rows into consecutive, roughly equal ranges of ``order_by`` and add the partition ID as ``slice``.

    Range bounds are resampled on every evaluation, so the result must be checkpointed if it is used twice.
    """
    return df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())


def find_consecutive_runs(
    df: DataFrame, key: str, order_by: Sequence[str], value: str
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows with the same ``value``, using null-safe equality.

    ``order_by`` must be unique within a key. Each run has ``key``, ``value``, ``row_count`` and three
    structs of the ``order_by`` columns: its ``first`` row, its ``last`` row and the key's ``next``
    row, which is null for the key's final run.
    """
    sort_key = struct(*order_by)
    single_row_runs_df = assign_range_slices(
        df.select(key, *order_by, value), key, *order_by
    ).select(
        key,
        "slice",
        value,
        sort_key.alias("first"),
        sort_key.alias("last"),
        lit(1).cast("bigint").alias("row_count"),
    )
    slice_window = Window.partitionBy(key, "slice").orderBy("first")
    partial_runs_df = _merge_adjacent_runs(
        single_row_runs_df.withColumn("next", lead("first").over(slice_window)),
        [key, "slice"],
        value,
    )

    # Only a slice's first and last runs can cross a slice boundary. Move them to one group per key,
    # at most two rows per slice; all other runs stay grouped by their own slice.
    is_boundary = col("next").isNull() | (row_number().over(slice_window) == 1)
    regrouped_df = partial_runs_df.withColumn("slice", when(~is_boundary, col("slice")))
    linked_df = regrouped_df.withColumn(
        "next", coalesce("next", lead("first").over(slice_window))
    )
    return _merge_adjacent_runs(linked_df, [key, "slice"], value).drop("slice")


def _merge_adjacent_runs(
    runs_df: DataFrame, group_by: list[str], value: str
) -> DataFrame:
    """Merge directly adjacent runs that have equal values within each group."""
    window = Window.partitionBy(*group_by).orderBy("first")
    is_adjacent = lag("next").over(window).eqNullSafe(col("first"))
    continues_run = is_adjacent & lag(value).over(window).eqNullSafe(col(value))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered_df = runs_df.withColumn("starts", ~continues_run).withColumn(
        "run", count_if("starts").over(cumulative_window)
    )
    return (
        numbered_df.groupBy(*group_by, "run", value)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("row_count").alias("row_count"),
            max_by("next", "last").alias("next"),
        )
        .drop("run")
    )


def exact_percentile(
    counts_df: DataFrame, key: str, value: str, count: str, percent: int
) -> DataFrame:
    """Compute each key's exact nearest-rank percentile of the integer ``value``, returned as ``value``.

    ``counts_df`` has one row per key and non-null value with its ``count``. It is read twice, so it
    should be checkpointed. A coarse histogram locates the band of 65,536 values containing the
    percentile, and only that band is sorted. A null key is treated like any other key.
    """
    banded_df = counts_df.selectExpr(
        key, value, count, f"shiftright({value}, {_BAND_BITS}) AS band"
    )
    histogram_df = banded_df.groupBy(key, "band").agg(F.sum(count).alias("in_band"))
    target_bands_df = histogram_df.selectExpr(
        f"{key} AS deciding_key",
        "band AS deciding_band",
        "in_band",
        f"""(sum(in_band) OVER (PARTITION BY {key}) * {percent} + 99) DIV 100
            - (sum(in_band) OVER (PARTITION BY {key} ORDER BY band) - in_band) AS rank_in_band""",
    ).filter("rank_in_band BETWEEN 1 AND in_band")
    return (
        banded_df.join(
            target_bands_df.hint("merge"),
            expr(f"{key} <=> deciding_key AND band = deciding_band"),
        )
        .withColumn(
            "reached", expr(f"sum({count}) OVER (PARTITION BY {key} ORDER BY {value})")
        )
        .filter("reached >= rank_in_band")
        .groupBy(key)
        .agg(F.min(value).alias(value))
    )


def split_by_arrival(
    df: DataFrame, arrival_col: str, count: int = 2
) -> dict[str, DataFrame]:
    """Split all rows into ``count`` disjoint, equal-width ranges of the integer ``arrival_col``, keyed by batch ID."""
    min_arrival, max_arrival = df.selectExpr(
        f"coalesce(min({arrival_col}), 0)", f"coalesce(max({arrival_col}), 0)"
    ).first()
    starts = sorted(
        {
            min_arrival + (max_arrival - min_arrival + 1) * batch // count
            for batch in range(count)
        }
    )
    ranges = zip(starts, [start - 1 for start in starts[1:]] + [max_arrival])
    return {
        f"{first}_to_{last}": df.filter(f"{arrival_col} BETWEEN {first} AND {last}")
        for first, last in ranges
    }
