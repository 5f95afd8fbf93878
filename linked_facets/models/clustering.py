"""k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 30
# Training converges when no centroid moves further than this.
TOLERANCE = 0.02


def cluster_points(
    points: DataFrame, key: str, features: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Return each point's key, its `cluster`, the cluster's `centre` and the `distance` to it.

    There are fewer than `k` clusters only if there are fewer than `k` distinct points.
    """
    centroids = [[0.0] * len(features)]
    if not points.isEmpty():
        vectors = points.select(array_to_vector(F.array(*features)).alias("features"))
        kmeans = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE)
        model = kmeans.fit(vectors)
        if len(model.clusterCenters()) < k:
            # A few extreme outliers can exhaust the default two k-means|| initialization steps.
            model = kmeans.setInitSteps(2 * k).fit(vectors)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())

    def build_candidate_sql(cluster_id: int, centroid: list[float]) -> str:
        squared_distance = " + ".join(
            f"pow(`{feature}` - {value!r}D, 2)"
            for feature, value in zip(features, centroid)
        )
        coordinates = ", ".join(f"{value!r}D" for value in centroid)
        return (
            f"struct(sqrt({squared_distance}) AS distance, {cluster_id}L AS cluster, "
            f"array({coordinates}) AS centre)"
        )

    candidates = ", ".join(
        build_candidate_sql(cluster_id, centroid)
        for cluster_id, centroid in enumerate(centroids)
    )
    nearest = points.selectExpr(
        f"`{key}`", f"array_min(array({candidates})) AS nearest"
    )
    return nearest.select(key, "nearest.cluster", "nearest.centre", "nearest.distance")
