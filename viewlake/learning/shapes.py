"""Clustering videos by the shape of their engagement curve."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.learning.convergence import MAX_ITERATIONS, require_convergence
from viewlake.reports.curves import sample_curves
from viewlake.session import run_concurrently
from viewlake.sources.scratch import materialize

_DECILES = range(11)


def curve_shapes(curves: DataFrame) -> DataFrame:
    """Sample each curve at 10% intervals of the video and normalize it by its peak.

    Curves with fewer than two positions, missing values or no viewers are excluded.
    """
    return (
        sample_curves(curves, [10 * decile for decile in _DECILES])
        .filter((F.col("size") > 1) & (F.col("holes") == 0) & (F.col("peak") > 0))
        .select(
            "media_id",
            F.transform("readings", lambda sample: sample / F.col("peak")).alias(
                "shape"
            ),
        )
    )


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 4, restarts: int = 4
) -> DataFrame:
    """Add each shape's k-means ``cluster`` and its Euclidean ``distance`` from the centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model of several seeded runs is used.
    """
    shapes = materialize(shapes, "shapes")
    if shapes.select("shape").distinct().count() < 2:
        return shapes.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    points = shapes.withColumn("features", array_to_vector("shape"))
    # The default solver fails when initialization finds fewer than k centroids.
    params = {
        "k": num_clusters,
        "solver": "row",
        "maxIter": MAX_ITERATIONS,
        "tol": 1e-6,
        "predictionCol": "cluster",
    }
    runs = {
        seed: partial(KMeans(seed=seed, **params).fit, points)
        for seed in range(restarts)
    }
    best_model = min(
        run_concurrently(shapes.sparkSession, runs).values(),
        key=lambda model: model.summary.trainingCost,
    )
    require_convergence("shape clusters", best_model.summary.numIter)
    clustered = best_model.transform(points)

    centroids = clustered.groupBy("cluster").agg(
        F.array(*[F.avg(F.col("shape")[i]) for i in _DECILES]).alias("mean")
    )
    squared_diffs = F.zip_with(
        "shape", "mean", lambda value, mean: F.pow(value - mean, 2)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one row per cluster.
    with_centroids = clustered.join(F.broadcast(centroids), "cluster")
    return with_centroids.select(
        "media_id", "shape", "cluster", distance.alias("distance")
    )
