from __future__ import annotations

import numpy as np
import pytest

from feedmill.operators.kmeans import NotConverged, cluster
from tests.support import assert_good_clustering


def run_clustering(spark, points: np.ndarray, partitions: int = 4) -> np.ndarray:
    rows = [(index, *map(float, point)) for index, point in enumerate(points)]
    points_df = spark.createDataFrame(rows, "id int, a double, b double").repartition(
        partitions
    )
    return np.array(
        sorted(
            cluster(points_df, ["a", "b"], 4)
            .select("id", "cluster", "distance")
            .collect()
        )
    )


def test_rare_outliers_get_their_own_cluster(spark):
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(size=(30_000, 2)), [[150, 150], [152, 151]]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    result = run_clustering(spark, points)
    assert_good_clustering(points, result[:, 1].astype(int), result[:, 2])
    assert np.array_equal(
        run_clustering(spark, points, partitions=7)[:, 1], result[:, 1]
    )


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_up_to_k_distinct_points_each_get_their_own_cluster(spark, distinct):
    points = np.array(
        [[0.0, 0.0]] * 500 + [[0.001 * step, 0.0] for step in range(distinct)]
    )
    result = run_clustering(spark, points)
    assert set(result[:, 1]) == set(range(distinct))
    assert result[:, 2].max() < 1e-9


def test_warns_when_not_converged_within_max_steps(spark):
    points_df = spark.range(1000).selectExpr("id / 300 AS a", "sin(id) AS b")
    with pytest.warns(NotConverged, match="still moved in step 2"):
        assert (
            cluster(points_df, ["a", "b"], 4, max_steps=2)
            .select("cluster")
            .distinct()
            .count()
            == 4
        )
