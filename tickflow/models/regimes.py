"""Cluster symbol-hours into four trading regimes with k-means on activity and price range.

Lloyd's algorithm is initialized with one centroid per quadrant (low/high activity by low/high
price range). Unlike random initialization, this is deterministic and never fits worse than the
quadrant split. Each iteration is a single aggregation that returns at most four rows.
"""

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    max_by,
    stddev_pop,
    struct,
)

from tickflow.functions.clock import HOUR, floor_time
from tickflow.functions.numbers import is_positive
from tickflow.storage.workspace import materialize

log = logging.getLogger(__name__)

NUM_REGIMES = 4

_FEATURES = ("activity", "price_range")
_MODEL_SCHEMA = (
    "means array<double>, deviations array<double>, centres array<array<double>>"
)

# K-means has converged when at most this fraction of the points would be reassigned.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 200

Point = list[float]


def hourly_features(candles: DataFrame) -> DataFrame:
    """Compute the log mean trade count and the log close price range per symbol and hour."""
    return (
        candles.filter(is_positive("close_price") & (col("trade_count") > 0))
        .groupBy("symbol", floor_time("window_start", HOUR).alias("hour_start"))
        .agg(
            F.log(avg("trade_count")).alias("activity"),
            (F.log(F.max("close_price")) - F.log(F.min("close_price"))).alias(
                "price_range"
            ),
        )
    )


def cluster_regimes(candles: DataFrame, model_dir: str) -> DataFrame:
    """Fit k-means and label each hour with its regime.

    The scaling parameters and centroids are saved under ``model_dir``, which must be new.
    """
    features = materialize(hourly_features(candles), "regime-hours")
    means, stddevs = features.agg(
        array(*(coalesce(avg(name), lit(0.0)) for name in _FEATURES)),
        array(*(coalesce(stddev_pop(name), lit(0.0)) for name in _FEATURES)),
    ).first()
    centroids = _fit_centroids(_standardize(features, means, stddevs))
    model = features.sparkSession.range(1, numPartitions=1).select(
        lit(means).alias("means"),
        lit(stddevs).alias("deviations"),
        lit(centroids).alias("centres"),
    )
    model.write.json(f"{model_dir}/model")
    return label_regimes(features, model_dir)


def label_regimes(features: DataFrame, model_dir: str) -> DataFrame:
    """Label each ``hourly_features`` row with the ``regime`` of the nearest saved centroid."""
    model = (
        features.sparkSession.read.schema(_MODEL_SCHEMA)
        .json(f"{model_dir}/model")
        .first()
    )
    points = _standardize(features, model.means, model.deviations)
    return points.select(
        *features.columns, _nearest_centroid(model.centres)["regime"].alias("regime")
    )


def _standardize(features: DataFrame, means: Point, stddevs: Point) -> DataFrame:
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(_FEATURES, means, stddevs)
    ]
    return features.withColumns(dict(zip("xy", scaled)))


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``regime``."""
    candidates = []
    for regime, (x, y) in enumerate(centroids):
        dx, dy = col("x") - x, col("y") - y
        distance = (dx * dx + dy * dy).alias("distance")
        candidates.append(struct(distance, lit(regime).alias("regime")))
    return least(*candidates)


def _fit_centroids(points: DataFrame) -> list[Point]:
    """Fit centroids with Lloyd's algorithm until convergence or the iteration limit."""
    centroids = [[-1.0, -1.0], [-1.0, 1.0], [1.0, -1.0], [1.0, 1.0]]
    clusters = _summarize_clusters(points, centroids, centroids)
    for _ in range(_MAX_ITERATIONS):
        if not clusters:
            break
        new_centroids = _update_centroids(clusters)
        new_clusters = _summarize_clusters(points, new_centroids, centroids)
        num_reassigned = sum(row["changed"] for row in new_clusters.values())
        total = sum(row["size"] for row in new_clusters.values())
        if num_reassigned <= _CONVERGENCE_TOLERANCE * total and len(
            new_clusters
        ) == len(clusters):
            break
        centroids, clusters = new_centroids, new_clusters
    else:
        log.warning("the regimes have not settled after %d iterations", _MAX_ITERATIONS)
    return centroids


def _summarize_clusters(
    points: DataFrame, centroids: list[Point], prev_centroids: list[Point]
) -> dict[int, Row]:
    """Return the size, mean, farthest point and reassignment count of each non-empty cluster."""
    assigned = points.withColumns(
        {
            "now": _nearest_centroid(centroids),
            "earlier": _nearest_centroid(prev_centroids),
        }
    )
    summary = assigned.groupBy("now.regime").agg(
        count("*").alias("size"),
        count_if(col("now.regime") != col("earlier.regime")).alias("changed"),
        array(avg("x"), avg("y")).alias("mean"),
        F.max("now.distance").alias("reach"),
        array(max_by("x", "now.distance"), max_by("y", "now.distance")).alias(
            "farthest"
        ),
    )
    return {row.regime: row for row in summary.collect()}


def _update_centroids(clusters: dict[int, Row]) -> list[Point]:
    """Return the cluster means, reseeding empty clusters at the point with the largest error."""
    outlier = max(clusters.values(), key=lambda row: row.reach).farthest
    return [
        clusters[regime].mean if regime in clusters else outlier
        for regime in range(NUM_REGIMES)
    ]
