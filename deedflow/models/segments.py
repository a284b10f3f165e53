"""Segment agents by early activity using k-means.

Lloyd's algorithm is initialised from equal-sized fee buckets instead of MLlib's random centroids.
The result is therefore independent of partitioning and never worse than the initial buckets.
Each iteration is one aggregation over the distinct feature vectors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.models.churn import FEATURES
from deedflow.operators.ordering import with_row_number
from deedflow.storage.scratch import materialize

_MAX_ITERATIONS = 300

Centroids = Sequence[Sequence[float]]


def agent_segments(
    features: DataFrame, num_segments: int = 5, tolerance: float = 0.005
) -> DataFrame:
    """Return each agent's ``segment``, numbered by ascending mean fees, and ``distance`` from the segment mean.

    Features are standardised first. ``tolerance`` is the maximum fraction of agents that may end up
    closer to another segment's mean than to their own.
    """
    agents = _standardise_features(materialize(features.select("agent_id", *FEATURES)))
    points = materialize(agents.groupBy(*FEATURES).count())
    num_segments = min(num_segments, points.count())
    if num_segments == 0:
        return agents.selectExpr("agent_id", "1 AS segment", "0D AS distance")

    centroids, means = _run_kmeans(
        points, _initial_centroids(agents, num_segments), tolerance
    )
    fee_order = sorted(range(num_segments), key=lambda i: means[i])
    labels = ", ".join(str(fee_order.index(i) + 1) for i in range(num_segments))
    return agents.selectExpr(
        "*", f"{_nearest_centroid(centroids)} AS nearest"
    ).selectExpr(
        "agent_id",
        f"array({labels})[nearest] AS segment",
        f"sqrt({_squared_distances(means)}[nearest]) AS distance",
    )


def _standardise_features(agents: DataFrame) -> DataFrame:
    moments = [
        f"array(avg({x}), IF(min({x}) < max({x}), 1 / stddev_pop({x}), 0))"
        for x in FEATURES
    ]
    stats = zip(FEATURES, agents.selectExpr(*moments).first())
    return agents.selectExpr(
        "agent_id",
        *[f"({x} - {mean or 0}D) * {scale}D AS {x}" for x, (mean, scale) in stats],
    )


def _initial_centroids(agents: DataFrame, num_buckets: int) -> Centroids:
    bucket_means = (
        with_row_number(agents, [], ["fees_0_6", "agent_id"], "place")
        .groupBy(F.expr(f"{num_buckets} * (place - 1) DIV place_total"))
        .agg(F.expr(f"array({', '.join(f'avg({x})' for x in FEATURES)})"))
    )
    return [mean for _, mean in sorted(bucket_means.collect())]


def _run_kmeans(
    points: DataFrame, centroids: Centroids, tolerance: float
) -> tuple[Centroids, Centroids]:
    """Return centroids that leave no cluster empty, and the means of the resulting clusters."""
    mean = ", ".join(f"sum({x} * count) / sum(count)" for x in FEATURES)
    previous = None
    for _ in range(_MAX_ITERATIONS):
        moved = f"nearest != {_nearest_centroid(previous)}" if previous else "true"
        cluster_stats = sorted(
            points.selectExpr("*", f"{_nearest_centroid(centroids)} AS nearest")
            .groupBy("nearest")
            .agg(
                F.expr(
                    f"struct(array({mean}) AS mean, sum(count) AS agents, sum(IF({moved}, count, 0)) AS moved)"
                )
            )
            .collect()
        )
        means = [stats.mean for _, stats in cluster_stats]
        if len(means) < len(centroids):
            previous = None
            centroids = means + _find_farthest_points(
                points, means, len(centroids) - len(means)
            )
        elif sum(s.moved for _, s in cluster_stats) <= tolerance * sum(
            s.agents for _, s in cluster_stats
        ):
            return previous, centroids
        else:
            previous, centroids = centroids, means
    raise RuntimeError(f"The segments did not settle in {_MAX_ITERATIONS} passes.")


def _find_farthest_points(
    points: DataFrame, centroids: Centroids, n: int
) -> list[list[float]]:
    """Return the ``n`` points farthest from their nearest centroid, used to reseed empty clusters."""
    farthest_first = points.orderBy(
        F.expr(f"-array_min({_squared_distances(centroids)})"), *FEATURES
    )
    return [list(row) for row in farthest_first.select(*FEATURES).take(n)]


def _squared_distances(centroids: Centroids) -> str:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"({x} - {coord}D) * ({x} - {coord}D)"
            for x, coord in zip(FEATURES, centroid)
        )

    return f"array({', '.join(map(squared_distance_sql, centroids))})"


def _nearest_centroid(centroids: Centroids) -> str:
    distances = _squared_distances(centroids)
    return f"(int(array_position({distances}, array_min({distances}))) - 1)"
