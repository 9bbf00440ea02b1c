"""K-means clustering of current employees by their five satisfaction ratings.

Ratings have low cardinality, so k-means runs on the distinct combinations, weighted by headcount.
Several trials with different seeds run together, sharing one aggregation per iteration. The fact
table is scanned only twice: to count the combinations, and to assign clusters.
"""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame

from stayscope.functions.expressions import named_columns
from stayscope.functions.text import IS_CURRENT
from stayscope.schema import RATINGS
from stayscope.sources.scratch import materialized

# After TRIAL_STEPS iterations, only the best trial continues to convergence.
TRIALS = 12
TRIAL_STEPS = 4

Centres = list[list[float]]

_POINT = f"CAST(array({', '.join(RATINGS)}) AS array<double>)"
_MEANS = {f"avg_{rating}": f"sum({rating} * count) / sum(count)" for rating in RATINGS}


class Clustering(NamedTuple):
    """Each employee's ``cluster_id`` and distance, and each cluster's size and mean ratings."""

    members: DataFrame
    profiles: DataFrame


class _StepResult(NamedTuple):
    """The means of a trial's non-empty clusters. Higher ``fit`` is lower within-cluster variance."""

    fit: float
    means: Centres


def cluster_by_ratings(fact: DataFrame, num_clusters: int = 6) -> Clustering:
    """Cluster current employees. Sums are over integers, so the result is deterministic."""
    current = fact.where(IS_CURRENT).select("snapshot_id", *RATINGS)
    points = materialized(current.groupBy(*RATINGS).count())
    num_clusters = min(num_clusters, points.count())
    results = [_StepResult(0, [])] * TRIALS
    for _ in range(TRIAL_STEPS):
        results = _run_kmeans_step(
            points,
            _init_centres(points, [result.means for result in results], num_clusters),
        )

    # Each iteration lowers the variance, so no assignment repeats and the loop terminates.
    centres, means = None, max(results).means
    while means != centres:
        (centres,) = _init_centres(points, [means], num_clusters)
        means = _run_kmeans_step(points, [centres])[0].means

    members = _assign_clusters(current, [centres]).select(
        "snapshot_id", "cluster_id", "squared_distance"
    )
    by_cluster = _assign_clusters(points, [centres]).groupBy("cluster_id")
    return Clustering(
        members, by_cluster.agg(*named_columns(employees="sum(count)", **_MEANS))
    )


def _assign_clusters(df: DataFrame, trials: list[Centres]) -> DataFrame:
    """Emit each row once per ``trial``, assigned to that trial's nearest centre, if it has any."""
    # Pass the centres as a single literal so that changing them doesn't trigger new Spark codegen.
    centres_expr = f"from_json('{json.dumps(trials)}', 'array<array<array<double>>>')"
    distance_expr = " + ".join(
        f"pow({rating} - centre[{i}], 2)" for i, rating in enumerate(RATINGS)
    )
    return (
        df.selectExpr("*", f"posexplode({centres_expr}) AS (trial, centres)")
        .selectExpr(
            "* EXCEPT (centres)",
            f"transform(centres, centre -> {distance_expr}) AS distances",
        )
        .selectExpr(
            "* EXCEPT (distances)",
            "CAST(array_position(distances, array_min(distances)) AS int) AS cluster_id",
            "array_min(distances) AS squared_distance",
        )
    )


def _init_centres(
    points: DataFrame, trials: list[Centres], num_clusters: int
) -> list[Centres]:
    """Sample each trial's missing centres, weighted by headcount times squared distance (k-means++).

    Weighted sampling uses exponential keys, derived from a hash so that it is deterministic.
    """
    while (min_centres := min(map(len, trials))) < num_clusters:
        uniform = f"(pmod(xxhash64({_POINT}, trial, {min_centres}), {2**50}) + 0.5D) / {2**50}"
        sampling_key = f"count * coalesce(squared_distance, 1) / -ln({uniform})"
        by_trial = _assign_clusters(points, trials).groupBy("trial")
        sampled = dict(
            by_trial.agg(
                *named_columns(won=f"max_by({_POINT}, {sampling_key})")
            ).collect()
        )
        trials = [
            [*centres, sampled[trial]][:num_clusters]
            for trial, centres in enumerate(trials)
        ]
    return trials


def _run_kmeans_step(points: DataFrame, trials: list[Centres]) -> list[_StepResult]:
    by_cluster = _assign_clusters(points, trials).groupBy("trial", "cluster_id")
    results = [_StepResult(0, [])] * len(trials)
    for trial, _, size, *mean in sorted(
        by_cluster.agg(*named_columns(n="sum(count)", **_MEANS)).collect()
    ):
        fit, means = results[trial]
        results[trial] = _StepResult(
            fit + size * sum(value**2 for value in mean), [*means, mean]
        )
    return results
