"""Exact top-k search by integer inner product, with block-max pruning.

Candidates are hash-partitioned into shards and queries into groups, both of bounded size, and each task
searches one shard for one group. The task splits the shard into blocks of consecutive ids and stores each
term's maximum and minimum per block, which give an upper bound on the block's score for a query. Each
query scans the blocks in descending order of upper bound, until a bound falls below its k-th best score.

Shards are searched in waves of increasing size. A query's k-th best score from earlier waves is its
pruning threshold, so later tasks skip more blocks and return only matches that can still enter the top k.

Pruning depends on the data: it works best when vectors are sparse or nearby ids have similar vectors,
and skips almost nothing for dense vectors in random order. The result is the same either way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, row_number, transform, when

from feedmill.llm.arrays import change_mask
from feedmill.llm.corpus import deduplicate_by_id
from feedmill.workspace import scratch_tables, stage_table, compute_task_count

_LONG = np.iinfo(np.int64)
_QUERY_BATCH_SIZE = 512
# Limits the number of shuffle files on disk at any one time.
_MAX_TASKS_PER_WAVE = 20_000
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise(vector: Column, scale: int = 64) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``, or to null if it is null or not finite."""

    def quantise_component(component: Column) -> Column:
        return when(
            F.abs(component) < float("inf"), floor(component.cast("double") * scale)
        )

    return transform(vector, quantise_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_rows: int = 32,
    rows_per_task: int = 32_768,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and a ``vector`` of integer weights, one per term. Ties go to the smaller
    id. Rows with a null id, vector or weight are dropped, and the rest are deduplicated by id. Shorter
    vectors are zero-padded. Scores that overflow 64 bits are clamped to the long range.
    """
    if min(k, block_rows, rows_per_task) < 1:
        raise ValueError("k and the sizes of blocks and tasks must be positive.")
    spark, queries, candidates = (
        candidates.sparkSession,
        _get_valid_vectors(queries),
        _get_valid_vectors(candidates),
    )
    num_shards = compute_task_count(spark, candidates.count(), rows_per_task)
    num_groups = queries.count() // rows_per_task + 1
    queries = queries.selectExpr(
        "*", f"pmod(xxhash64(vec_id), {num_groups}) AS query_group"
    )
    candidates = candidates.selectExpr(
        "*", f"pmod(xxhash64(vec_id DIV {block_rows}), {num_shards}) AS shard"
    )

    def search_shard(query_group: pa.Table, shard: pa.Table) -> pa.Table:
        matches = [np.empty((3, 0), np.int64)]
        if len(query_group) and len(shard):
            num_terms = max(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (query_group, shard)
            )
            index = BlockIndex(
                shard["vec_id"].to_numpy(),
                _to_matrix(shard["vector"], num_terms),
                block_rows,
            )
            for batch in query_group.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
                ids = batch["vec_id"].to_numpy()
                floors = batch["floor"].fill_null(_LONG.min).to_numpy()
                matches.append(
                    index.search(
                        ids,
                        _to_matrix(batch["vector"], num_terms),
                        k,
                        skip_own_id,
                        floors,
                    )
                )
        return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])

    def search_wave(wave_queries: DataFrame, wave: range) -> DataFrame:
        sides = (
            wave_queries.selectExpr(
                "*", f"explode(sequence({wave[0]}, {wave[-1]})) AS shard"
            ),
            candidates.filter(col("shard").between(wave[0], wave[-1])).selectExpr(
                "*", f"explode(sequence(0, {num_groups - 1})) AS query_group"
            ),
        )
        task_id = expr(f"int((shard - {wave[0]}) * {num_groups} + query_group)")
        left, right = (
            side.withColumn("task", task_id).repartitionById(
                len(wave) * num_groups, "task"
            )
            for side in sides
        )
        return (
            left.groupBy("task")
            .cogroup(right.groupBy("task"))
            .applyInArrow(search_shard, _MATCH_SCHEMA)
        )

    first_wave, *later_waves = _plan_waves(
        num_shards, num_groups, spark.sparkContext.defaultParallelism
    )
    with scratch_tables(spark, "top-k") as stage:
        top_k_df = _rank_top_k(
            search_wave(queries.selectExpr("*", "bigint(NULL) AS floor"), first_wave), k
        )
        for wave in later_waves:
            top_k_df = stage(top_k_df)
            thresholds_df = top_k_df.filter(col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            matches_df = search_wave(
                queries.join(thresholds_df.hint("shuffle_hash"), "vec_id", "left"), wave
            )
            top_k_df = _rank_top_k(matches_df.unionByName(top_k_df.drop("rank")), k)
        return stage_table(top_k_df, "top-k")


def _plan_waves(num_shards: int, num_groups: int, num_cores: int) -> Iterator[range]:
    """Yield each wave's shard range: first enough to use all cores, then three times the total so far, up to a cap."""
    start = 0
    wave_size = math.ceil(num_cores / num_groups)
    while start < num_shards:
        yield range(start, start := min(start + wave_size, num_shards))
        wave_size = max(min(3 * start, _MAX_TASKS_PER_WAVE // num_groups), wave_size)


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class BlockIndex:
    """Block-max index over one shard: vectors sorted by id, with each term's maximum and minimum per block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        order = np.argsort(ids)
        self._ids = ids[order]
        self._block_rows = block_rows
        self._forward = vectors[order]
        block_starts = np.arange(0, len(ids), block_rows)
        self._extremes = np.hstack(
            [
                ufunc.reduceat(self._forward, block_starts)
                for ufunc in (np.maximum, np.minimum)
            ]
        )
        self.blocks_scored = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        skip_own_id: bool,
        floors: np.ndarray | int = _LONG.min,
    ) -> np.ndarray:
        """Return the top matches scoring at least ``floors``, as three rows: query ids, vector ids and scores.

        Queries advance together in rounds that double in block count, so a single matrix product scores
        a block for all queries that scan it in the same round.
        """
        num_rows = len(self._ids)
        k = min(k, len(self._ids))
        max_abs_score = np.abs(queries.astype(float)).sum(axis=1).max() * np.abs(
            self._extremes.astype(float)
        ).max(initial=0)
        queries = queries.astype(float if max_abs_score < 2**52 else object)
        upper_bounds = _inner_products(
            np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]), self._extremes
        )
        block_order = np.argsort(~upper_bounds, axis=1, kind="stable")

        # Each query's running top k, in rank order. The position ``num_rows`` is a sentinel for no match.
        scores = np.full((k, len(queries)), floors).T
        positions = np.full((len(queries), k), num_rows)
        top_k_queries = np.repeat(np.arange(len(queries)), k)
        num_visited = 0
        while (round_blocks := block_order[:, num_visited : 2 * num_visited + 1]).size:
            active_queries, offsets = np.nonzero(
                np.take_along_axis(upper_bounds, round_blocks, axis=1) >= scores[:, -1:]
            )
            if not active_queries.size:
                break
            self.blocks_scored += active_queries.size
            by_block = np.argsort(round_blocks[active_queries, offsets])
            blocks = round_blocks[active_queries, offsets][by_block]
            active_queries = active_queries[by_block]
            group_starts = np.flatnonzero(change_mask(blocks))
            entries = [(top_k_queries, scores.ravel(), positions.ravel())]
            for block, block_queries in zip(
                blocks[group_starts], np.split(active_queries, group_starts[1:])
            ):
                span = np.arange(
                    block * self._block_rows,
                    min((block + 1) * self._block_rows, num_rows),
                )
                block_scores = _inner_products(
                    queries[block_queries], self._forward[span]
                )
                kth = scores[block_queries, -1:]
                is_better = (block_scores > kth) | (
                    (block_scores == kth) & (span < positions[block_queries, -1:])
                )
                if skip_own_id:
                    is_better &= self._ids[span] != query_ids[block_queries, None]
                query_idx, vector_idx = np.nonzero(is_better)
                entries.append(
                    (
                        block_queries[query_idx],
                        block_scores[query_idx, vector_idx],
                        span[vector_idx],
                    )
                )
            entry_queries, scores, positions = map(np.concatenate, zip(*entries))
            ranked = np.lexsort((positions, ~scores, entry_queries))
            top_k = ranked[
                np.flatnonzero(change_mask(entry_queries[ranked]))[:, None]
                + np.arange(k)
            ]
            scores = scores[top_k]
            positions = positions[top_k]
            num_visited = num_visited + round_blocks.shape[1]

        is_match = positions.ravel() < num_rows
        return np.stack(
            [
                query_ids[top_k_queries[is_match]],
                self._ids[positions.ravel()[is_match]],
                scores.ravel()[is_match],
            ]
        )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "cast(vec_id AS bigint) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    return deduplicate_by_id(
        typed_df.filter(
            "vec_id IS NOT NULL AND forall(vector, weight -> weight IS NOT NULL)"
        ),
        "vec_id",
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, num_terms: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_terms), np.int64)
    matrix[np.arange(num_terms) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. ``queries`` holds doubles when those are exact, and Python ints otherwise."""
    products = queries @ vectors.T.astype(queries.dtype)
    return (
        products.clip(_LONG.min, _LONG.max) if queries.dtype == object else products
    ).astype(np.int64)
