from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from feedmill.llm.top_k import BlockIndex, quantise, top_k_search
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: dict, candidates: dict, k: int, skip_own_id: bool
) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        eligible = {
            id: vector
            for id, vector in candidates.items()
            if not (skip_own_id and id == query_id)
        }
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), id)
            for id, vector in eligible.items()
        )
        results += [
            (query_id, rank, id, -score)
            for rank, (score, id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_sharded_search_matches_brute_force_with_ties_and_skew(
    spark, many_partitions, skip_own_id
):
    rng = random.Random(1)
    vectors = {
        id: [rng.randint(-3, 3) for _ in range(rng.choice([0, 3, 6, 6]))]
        for id in range(-300, 900, 2)
    }
    vectors |= {id: [3, 3, 3, -3, 0, 1] for id in range(1, 600, 2)}
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(vectors.items(), VECTORS_SCHEMA)
    )
    result_df = top_k_search(
        vectors_df.filter("vec_id % 7 = 0"),
        vectors_df,
        9,
        skip_own_id,
        block_rows=4,
        rows_per_task=100,
    )
    assert to_sorted_rows(result_df) == brute_force_top_k(
        {id: vectors[id] for id in vectors if id % 7 == 0}, vectors, 9, skip_own_id
    )


def test_prunes_blocks_that_cannot_reach_top_k():
    vectors = np.kron(np.eye(50, dtype=np.int64), np.arange(1, 65)[:, None])
    index = BlockIndex(np.arange(len(vectors)), vectors, block_rows=16)
    _, ids, scores = index.search(
        np.array([0]), np.eye(50, dtype=np.int64)[[7]], 3, skip_own_id=False
    )
    assert (ids.tolist(), scores.tolist()) == ([511, 510, 509], [64, 63, 62])
    assert index.blocks_scored == 1


def test_handles_invalid_rows_duplicates_and_scores_beyond_double_precision(spark):
    large = 2**31 + 1
    rows = [
        (1, [large]),
        (1, [large]),
        (2, [large + 2]),
        (3, None),
        (4, [1, None]),
        (None, [5]),
        (5, [2**62]),
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    result_df = top_k_search(vectors_df.filter("vec_id = 1"), vectors_df, 20)
    assert to_sorted_rows(result_df) == [
        (1, 1, 5, 2**63 - 1),
        (1, 2, 2, large * (large + 2)),
        (1, 3, 1, large * large),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = spark.createDataFrame([(1, [1])], VECTORS_SCHEMA)
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert (
        top_k_search(vectors_df, empty_df, 3).count()
        == top_k_search(empty_df, vectors_df, 3).count()
        == 0
    )


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    components = expr("array(0.5F, -0.001F, 0F, float('nan'), float('-inf'), NULL)")
    assert spark.range(1).select(quantise(components)).first()[0] == [
        32,
        -1,
        0,
        None,
        None,
        None,
    ]


def test_score_lower_bounds_prune_blocks_and_filter_results():
    index = BlockIndex(np.arange(64), np.arange(64)[:, None], block_rows=4)
    query_ids, ids, _ = index.search(
        np.array([100, 101]), np.array([[1], [1]]), 20, False, floors=np.array([62, 64])
    )
    assert (query_ids.tolist(), ids.tolist(), index.blocks_scored) == (
        [100, 100],
        [63, 62],
        1,
    )
