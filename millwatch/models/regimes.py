"""Operating regimes: k-means over the standardised temperature, speed and OEE of machine windows.

Spark ML's k-means uses random initialisation and may leave a cluster empty. This implementation initialises
from equal-sized speed buckets, a natural baseline, so it is deterministic and never worse than that baseline.
Each iteration is a single aggregation that returns one row per regime.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    stddev_pop,
    struct,
)

from millwatch.functions.measures import count_measure
from millwatch.functions.numbers import sum_columns, is_finite
from millwatch.operators.metrics import METRICS_KEY
from millwatch.operators.selection import current_windows, identity_columns
from millwatch.operators.timeline import Timeline
from millwatch.session import materialize

FEATURE_COLUMNS = ("avg_temperature", "avg_speed", "avg_oee")

# Maps each regime ID to its centroid.
Centroids = dict[int, tuple[float, ...]]

# The fit has converged when at most this fraction of the windows would be reassigned.
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class Regimes:
    """``windows`` holds each window's regime and distance to its centroid; ``centres`` holds the unscaled centroids."""

    windows: DataFrame
    centres: DataFrame


def operating_regimes(
    metrics: DataFrame, num_clusters: int = 4, patience: int = 5000
) -> Regimes:
    """Cluster the windows whose three features are all finite into ``num_clusters`` regimes.

    Raises ``RuntimeError`` if k-means has not converged after ``patience`` iterations.
    """
    valid_windows = current_windows(metrics).filter(
        is_finite(FEATURE_COLUMNS[0])
        & is_finite(FEATURE_COLUMNS[1])
        & is_finite(FEATURE_COLUMNS[2])
    )
    points, num_points = _standardise_features(
        materialize(
            valid_windows.select(
                *identity_columns(metrics), *METRICS_KEY, *FEATURE_COLUMNS
            )
        )
    )
    centroids, means = _run_kmeans(
        points,
        num_points,
        _init_centroids_by_speed(points, num_points, num_clusters),
        num_clusters,
        patience,
    )
    assigned = points.withColumn("regime", _nearest_centroid(centroids))
    return Regimes(
        windows=assigned.select(
            *METRICS_KEY,
            "regime",
            _distance_to_assigned_centroid(means).alias("distance"),
        ),
        centres=assigned.groupBy("regime").agg(
            count("*").alias("windows"), *[avg(c).alias(c) for c in FEATURE_COLUMNS]
        ),
    )


def _scaled_features() -> list[Column]:
    return [col(f"z_{feature}") for feature in FEATURE_COLUMNS]


def _centroid_agg() -> Column:
    return struct(*map(avg, _scaled_features())).alias("mean")


def _squared_distance_sql(centroid: tuple[float, ...]) -> str:
    """Build the squared distance as SQL. It is rebuilt every iteration, and a Column would cost a JVM call per term."""
    offsets = [
        f"(z_{feature} - double('{coordinate!r}'))"
        for feature, coordinate in zip(FEATURE_COLUMNS, centroid)
    ]
    return " + ".join(f"{offset} * {offset}" for offset in offsets)


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = {
        regime: _squared_distance_sql(centroid)
        for regime, centroid in sorted(centroids.items())
    }
    when_clauses = " ".join(
        f"WHEN {distance} THEN {regime}" for regime, distance in distances.items()
    )
    return expr(
        f"CASE array_min(array({', '.join(distances.values())})) {when_clauses} END"
    )


def _distance_to_assigned_centroid(centroids: Centroids) -> Column:
    when_clauses = " ".join(
        f"WHEN {regime} THEN {_squared_distance_sql(centroid)}"
        for regime, centroid in centroids.items()
    )
    return expr(f"sqrt(CASE regime {when_clauses} END)")


def _standardise_features(windows: DataFrame) -> tuple[DataFrame, int]:
    stat_aggs = [
        struct(avg(feature), stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in FEATURE_COLUMNS
    ]
    num_points, *feature_stats = windows.agg(count("*"), *stat_aggs).first()
    z_scores = {
        f"z_{feature}": (
            (col(feature) - mean) / stddev if has_variance and stddev else lit(0.0)
        )
        for feature, (mean, stddev, has_variance) in zip(FEATURE_COLUMNS, feature_stats)
    }
    return windows.withColumns(z_scores), num_points


def _init_centroids_by_speed(
    points: DataFrame, num_points: int, num_clusters: int
) -> Centroids:
    by_speed = Timeline.of(
        points, [], ["avg_speed", *(identity_columns(points) or METRICS_KEY)]
    )
    bucket_ends = [
        n * (num_points // num_clusters) + min(n, num_points % num_clusters)
        for n in range(1, num_clusters + 1)
    ]
    regime = sum_columns((col("rank") > end).cast("int") for end in bucket_ends)
    buckets = (
        by_speed.with_running(rank=count_measure())
        .rows.groupBy(regime.alias("regime"))
        .agg(_centroid_agg())
        .collect()
    )
    return {row.regime: tuple(row.mean) for row in buckets} or {
        0: (0.0,) * len(FEATURE_COLUMNS)
    }


def _run_kmeans(
    points: DataFrame,
    num_points: int,
    centroids: Centroids,
    num_clusters: int,
    patience: int,
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm. Return the centroids used for assignment and the means of the resulting clusters."""
    previous_centroids = centroids
    centroids_are_means = False
    for _ in range(patience):
        cluster_stats = _run_kmeans_iteration(points, centroids, previous_centroids)
        if (
            not cluster_stats
            or centroids_are_means
            and sum(row.moved for row in cluster_stats)
            <= _CONVERGENCE_TOLERANCE * num_points
        ):
            return previous_centroids, centroids
        means = {row.regime: tuple(row.mean) for row in cluster_stats}
        reseeded = _reseed_empty_clusters(
            points, centroids, empty=sorted(set(range(num_clusters)) - set(means))
        )
        previous_centroids = centroids
        centroids = means | reseeded
        centroids_are_means = not reseeded
    raise RuntimeError(f"the regimes have not settled after {patience} passes")


def _run_kmeans_iteration(
    points: DataFrame, centroids: Centroids, previous_centroids: Centroids
) -> list[Row]:
    return (
        points.withColumns(
            {
                "regime": _nearest_centroid(centroids),
                "before": _nearest_centroid(previous_centroids),
            }
        )
        .groupBy("regime")
        .agg(_centroid_agg(), count_if(col("before") != col("regime")).alias("moved"))
        .collect()
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, empty: list[int]
) -> Centroids:
    """Return new centroids for the ``empty`` clusters, each at the farthest point of a cluster that can be split."""
    if not empty:
        return {}
    coordinates = struct(*_scaled_features())
    splittable = (
        points.withColumn("regime", _nearest_centroid(centroids))
        .groupBy("regime")
        .agg(
            F.max(
                struct(_distance_to_assigned_centroid(centroids), *_scaled_features())
            ).alias("outermost"),
            (F.min(coordinates) != F.max(coordinates)).alias("can_split"),
        )
        .filter("can_split")
        .collect()
    )
    farthest_first = sorted((tuple(row.outermost) for row in splittable), reverse=True)
    return {regime: candidate[1:] for regime, candidate in zip(empty, farthest_first)}
