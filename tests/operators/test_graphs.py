from __future__ import annotations

import itertools
import random
from collections import defaultdict
from collections.abc import Iterable

import pytest

from feedmill.operators.components import connected_components
from feedmill.operators.proximity import cluster_nearby_points


def compute_component_labels(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours, labels = defaultdict(set), {}
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def test_connected_components_handles_long_paths_stars_and_loops_in_small_chunks(
    spark, many_partitions
):
    rng = random.Random(2)
    edges = [
        *itertools.pairwise(range(3000)),
        *itertools.pairwise(rng.sample(range(5000, 6000), 300)),
        *((9999, leaf) for leaf in range(7000, 7400)),
        *((rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(200)),
        (8000, 8000),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "source bigint, target bigint"),
        edges_per_chunk=200,
    )
    assert dict(result_df.collect()) == compute_component_labels(
        itertools.chain(*edges), edges
    )


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(
            spark.createDataFrame([], "source bigint, target bigint")
        ).count()
        == 0
    )


@pytest.mark.parametrize("t_reach, xy_reach", [(50, 7), (9, 100), (3, 0)])
def test_proximity_clusters_match_brute_force(spark, t_reach, xy_reach):
    """Use small groups of points so that many grid cells are adjacent but not connected."""
    rng = random.Random(xy_reach)
    thresholds = (t_reach, xy_reach, xy_reach)
    points = []
    for _ in range(150):
        centre = [rng.randrange(-12 * (r + 1), 12 * (r + 1)) for r in thresholds]
        points += [
            tuple(
                c + rng.randrange(5 * (r + 1) // 2) for c, r in zip(centre, thresholds)
            )
            for _ in range(7)
        ]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(points)), 2)
        if all(abs(p - q) <= r for p, q, r in zip(points[a], points[b], thresholds))
    ]

    points_df = spark.createDataFrame(
        [(i, *point) for i, point in enumerate(points)],
        "id int, t bigint, x bigint, y bigint",
    )
    min_id_by_cluster, actual = {}, {}
    for row in sorted(cluster_nearby_points(points_df, t_reach, xy_reach).collect()):
        actual[row.id] = min_id_by_cluster.setdefault(row.chain, row.id)
    assert actual == compute_component_labels(range(len(points)), edges)


def test_adjacent_cells_are_connected_correctly_in_every_direction(spark):
    """Use isolated pairs of adjacent cells with a few points each so that every merge decision affects the result."""
    rng, points, expected = random.Random(4), [], {}
    for pair_id, direction in enumerate(
        list(itertools.product((-1, 0, 1), repeat=3)) * 120
    ):
        cell_points, neighbour_points = (
            [
                tuple(10 * (c + 4 * pair_id) + rng.randrange(10) for c in cell)
                for _ in range(rng.randrange(1, 5))
            ]
            for cell in ((0, 0, 0), direction)
        )
        points += [(pair_id, *point) for point in cell_points + neighbour_points]
        is_connected = any(
            all(abs(a - b) <= 9 for a, b in zip(p, q))
            for p in cell_points
            for q in neighbour_points
        )
        expected[pair_id] = 1 if is_connected else 2
    clustered_df = cluster_nearby_points(
        spark.createDataFrame(points, "pair int, t bigint, x bigint, y bigint"), 9, 9
    )
    assert (
        dict(
            clustered_df.select("pair", "chain")
            .distinct()
            .groupBy("pair")
            .count()
            .collect()
        )
        == expected
    )


def test_dense_cells_are_clustered_without_pairwise_comparison(spark):
    dense_df = spark.range(300_000).selectExpr(
        "id", "id % 20011 AS t", "id % 199 AS x", "id % 197 AS y"
    )
    assert (
        cluster_nearby_points(dense_df, 10_800, 100).select("chain").distinct().count()
        == 1
    )
