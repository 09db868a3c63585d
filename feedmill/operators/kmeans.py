"""Deterministic k-means whose result is independent of input partitioning.

MLlib samples its initial centres per partition, and each restart would require a separate fit.
Here k-means++ samples by hashing the points, and all runs iterate together: each iteration of Lloyd's
algorithm is a single aggregation over all rows, and only the centres are collected to the driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from feedmill.functions.draws import seeded_randint
from feedmill.workspace import cached

Centres = list[list[float]]

_RANDOM_RANGE = 1 << 52


class NotConverged(UserWarning):
    """The best run did not converge to the given tolerance within the iteration limit."""


@dataclass
class _KMeansRun:
    """State of one run: the ``centres`` used for the latest assignment and the resulting cluster ``means``."""

    number: int
    centres: Centres = field(default_factory=list)
    means: Centres = field(default_factory=list)
    moved_share: float = 1.0
    cost: float = 0.0


def cluster(
    points_df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = 42,
    num_runs: int = 8,
    tolerance: float = 0.002,
    max_steps: int = 300,
) -> DataFrame:
    """Add ``cluster`` (0 to ``k - 1``) and each point's ``distance`` to its cluster mean.

    Features must be finite and standardised. All ``k`` clusters are used if there are enough distinct
    points; empty clusters are reseeded. A run converges when the fraction of points reassigned in an
    iteration is at most ``tolerance``. The run with the lowest sum of squared distances is selected.
    Emits a :class:`NotConverged` warning if that run has not converged within ``max_steps``.
    """
    with cached(
        points_df.groupBy(*features).agg(count("*").alias("weight"))
    ) as weighted_df:
        if not (k := min(k, weighted_df.count())):
            return points_df.selectExpr("*", "0 AS cluster", "0D AS distance")
        runs = active_runs = [_KMeansRun(run_id) for run_id in range(num_runs)]
        for _ in range(max_steps):
            while runs_to_seed := [run for run in active_runs if len(run.means) < k]:
                _sample_next_centres(weighted_df, features, runs_to_seed, seed)
            _run_lloyd_step(weighted_df, features, active_runs)
            if not (
                active_runs := [
                    run
                    for run in active_runs
                    if run.moved_share > tolerance or len(run.means) < k
                ]
            ):
                break
    best_run = min(runs, key=lambda run: (len(run.means) < k, run.cost))
    if best_run in active_runs:
        warnings.warn(
            f"{best_run.moved_share:.2%} of the points still moved in step {max_steps}.",
            NotConverged,
            2,
        )
    centres = best_run.centres if len(best_run.means) == k else best_run.means
    assigned_df = points_df.selectExpr(
        "*", f"{_nearest_centre(features, _centres_literal(centres), k)} AS cluster"
    )
    squared_distances = _squared_distances(
        features, _centres_literal(best_run.means), k
    )
    return assigned_df.selectExpr(
        "*", f"sqrt({squared_distances}[cluster]) AS distance"
    )


def _sample_next_centres(
    weighted_df: DataFrame,
    features: Sequence[str],
    runs: Sequence[_KMeansRun],
    seed: int,
) -> None:
    """Sample one more centre per run, weighted by squared distance to the nearest existing centre.

    Each point gets an exponentially distributed key with that weight as its rate; the smallest key is selected.
    """
    max_centres = max(len(run.means) for run in runs)
    rate = f"weight * coalesce(array_min({_squared_distances(features, 'means', max_centres + 1)}), 1)"
    hash_inputs = ", ".join(["run", "size(means)", *features])
    sampling_key = f"try_divide(-ln(({seeded_randint(_RANDOM_RANGE, seed, 'centre', hash_inputs)} + 1) / {_RANDOM_RANGE}), {rate})"
    sampled_point = expr(f"min_by(array({', '.join(features)}), {sampling_key})")
    centre_by_run = dict(
        _replicate_per_run(weighted_df, runs)
        .groupBy("run")
        .agg(sampled_point)
        .collect()
    )
    for run in runs:
        run.means = [*run.means, centre_by_run[run.number]]


def _run_lloyd_step(
    weighted_df: DataFrame, features: Sequence[str], runs: Sequence[_KMeansRun]
) -> None:
    """Advance each run by one iteration of Lloyd's algorithm."""
    k = len(runs[0].means)
    cluster_stats = sorted(
        _replicate_per_run(weighted_df, runs)
        .selectExpr("*", f"{_nearest_centre(features, 'means', k)} AS cluster")
        .groupBy("run", "cluster")
        .agg(
            F.sum("weight").alias("size"),
            expr(
                f"sum(if(cluster <=> {_nearest_centre(features, 'centres', k)}, 0, weight)) AS moved"
            ),
            expr(
                f"sum(weight * array_min({_squared_distances(features, 'means', k)})) AS cost"
            ),
            expr(
                f"array({', '.join(f'sum(weight * {name})' for name in features)}) AS sums"
            ),
        )
        .collect()
    )
    for run in runs:
        run_stats = [row for row in cluster_stats if row.run == run.number]
        # Round away floating-point differences caused by the order in which partial sums are added.
        run.centres, run.means = run.means, [
            [round(total / row.size, 11) for total in row.sums] for row in run_stats
        ]
        run.cost = float(f"{sum(row.cost for row in run_stats):.10g}")
        run.moved_share = sum(row.moved for row in run_stats) / sum(
            row.size for row in run_stats
        )


def _replicate_per_run(weighted_df: DataFrame, runs: Sequence[_KMeansRun]) -> DataFrame:
    """Replicate each point per run. Passing centres as data, not constants, lets iterations reuse generated code."""
    states = (
        f"struct({run.number}, {_centres_literal(run.centres)}, {_centres_literal(run.means)})"
        for run in runs
    )
    return weighted_df.selectExpr(
        "*", f"inline(array({', '.join(states)})) AS (run, centres, means)"
    )


def _centres_literal(centres: Centres) -> str:
    """Build a Spark SQL array literal of the flattened coordinates of all centres."""
    return f"cast(array({', '.join(f'{coord!r}D' for centre in centres for coord in centre)}) AS array<double>)"


def _squared_distances(features: Sequence[str], centres: str, k: int) -> str:
    """Build SQL for a point's squared distance to each of ``k`` centres, with null for missing centres."""

    def squared_distance(index: int) -> str:
        deltas = (
            f"({name} - get({centres}, {index * len(features) + axis}))"
            for axis, name in enumerate(features)
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return f"array({', '.join(map(squared_distance, range(k)))})"


def _nearest_centre(features: Sequence[str], centres: str, k: int) -> str:
    distances = _squared_distances(features, centres, k)
    return f"int(array_position({distances}, array_min({distances})) - 1)"
