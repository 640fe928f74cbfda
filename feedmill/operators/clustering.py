"""K-means clustering that guarantees non-empty clusters."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill import storage

_MAX_STEPS = 500
_MAX_STARTS = 20


def k_means(points: DataFrame, feature_cols: Sequence[str], k: int) -> DataFrame:
    """Assign each point to one of `k` non-empty clusters, adding a zero-based `cluster_no`.

    With at most `k` distinct points, each gets its own cluster. Otherwise, k-means runs to
    convergence, so every point is nearest to its own cluster's centroid. A run that fails to
    converge or leaves a cluster empty is retried with the next seed.
    """
    points, features = storage.materialize(points), F.array(*feature_cols)
    distinct_points = [row[0] for row in points.select(features).distinct().take(k + 1)]
    if len(distinct_points) <= k:
        centroids = F.lit(sorted(distinct_points)).cast("array<array<double>>")
        return points.withColumn(
            "cluster_no", F.array_position(centroids, features).cast("int") - 1
        )

    points = points.withColumn("_point", array_to_vector(features))
    for seed in range(_MAX_STARTS):
        model = KMeans(
            featuresCol="_point",
            predictionCol="cluster_no",
            k=k,
            maxIter=_MAX_STEPS,
            tol=1e-9,
            seed=seed,
        ).fit(points)
        if all(model.summary.clusterSizes) and model.summary.numIter < _MAX_STEPS:
            return model.transform(points).drop("_point")
    raise RuntimeError(
        f"none of {_MAX_STARTS} starts of k-means settled on {k} clusters"
    )
