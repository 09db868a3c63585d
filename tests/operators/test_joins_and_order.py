from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from feedmill.operators.lookup import lookup_join
from feedmill.operators.ordering import (
    split_by_arrival,
    exact_percentile,
    assign_range_slices,
    find_consecutive_runs,
)
from tests.support import assert_same_rows, physical_plan, to_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffle_lookup_join_matches_broadcast_join(spark, how):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 1500 THEN 0 WHEN id < 2900 THEN id END AS key"
    )
    lookup_df = spark.range(0, 3000, 7).selectExpr("id AS key", "-id AS found")
    broadcast_df, shuffled_df = (
        lookup_join(df, lookup_df, ["key"], "id", how, limit)
        for limit in (1 << 20, 100)
    )
    assert [
        "SortMergeJoin" in physical_plan(joined_df)
        for joined_df in (broadcast_df, shuffled_df)
    ] == [False, True]
    assert_same_rows(broadcast_df, df.join(lookup_df, "key", how))
    assert_same_rows(shuffled_df, broadcast_df)


def test_shuffle_lookup_join_spreads_hot_key_across_partitions(spark, many_partitions):
    skewed_df = spark.range(40_000).selectExpr("id", "if(id < 30000, 0, id) AS key")
    joined_df = lookup_join(
        skewed_df, spark.range(40_000).toDF("key"), ["key"], "id", broadcast_limit=0
    )
    sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 40_000 and max(sizes) < 8000


def test_hot_key_is_spread_across_slices_with_identical_timestamps(
    spark, many_partitions
):
    df = spark.range(8000).selectExpr("id", "'hot' AS key", "0 AS instant")
    sizes = [
        row["count"]
        for row in assign_range_slices(df, "key", "instant", "id")
        .groupBy("slice")
        .count()
        .collect()
    ]
    assert max(sizes) < 2000


@pytest.mark.parametrize("stay", [0.3, 0.9, 0.999])
def test_consecutive_runs_are_merged_across_slices(spark, many_partitions, stay):
    rng, rows, code = random.Random(11), [], None
    for position in range(2000):
        code = code if rng.random() < stay else rng.choice(["a", "b", None])
        rows.append(
            (
                rng.choice(["hot"] * 6 + ["cold", f"rare {position % 40}"]),
                position,
                code,
            )
        )

    expected = []
    for key, key_rows in itertools.groupby(sorted(rows), lambda row: row[0]):
        runs = [list(run) for _, run in itertools.groupby(key_rows, lambda row: row[2])]
        for run, next_run in zip(runs, [*runs[1:], None]):
            expected.append(
                (
                    key,
                    run[0][1],
                    run[-1][1],
                    run[0][2],
                    len(run),
                    next_run and next_run[0][1],
                )
            )

    result_df = find_consecutive_runs(
        spark.createDataFrame(rows, "key string, place int, code string"),
        "key",
        ["place"],
        "code",
    )
    assert (
        to_sorted_rows(
            result_df.selectExpr(
                "key",
                "first.place a",
                "last.place b",
                "code",
                "row_count",
                "next.place c",
            )
        )
        == expected
    )


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_exact_percentile_matches_nearest_rank(spark, percent):
    rng = random.Random(percent)
    values = {
        key: [
            rng.choice([0, 65_535, 65_536, rng.randrange(-(10**6), 10**6)])
            for _ in range(size)
        ]
        for key, size in {"hot": 3000, None: 20, "twenty-one": 21, "single": 1}.items()
    }
    df = spark.createDataFrame(
        [(key, value) for key in values for value in values[key]],
        "key string, value bigint",
    )
    result_df = exact_percentile(
        df.groupBy("key", "value").count(), "key", "value", "count", percent
    )
    assert dict(result_df.collect()) == {
        key: sorted(v)[math.ceil(len(v) * percent / 100) - 1]
        for key, v in values.items()
    }


@pytest.mark.parametrize("ids", [[-(2**63), 0, 2**63 - 1], [5], [], list(range(10))])
def test_arrival_batches_contain_each_row_exactly_once(spark, ids):
    batches = split_by_arrival(
        spark.createDataFrame([(i,) for i in ids], "id bigint"), "id", count=3
    )
    assert (
        sorted(row.id for batch in batches.values() for row in batch.collect()) == ids
    )
