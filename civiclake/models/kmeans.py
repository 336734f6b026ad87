"""K-means over distinct points weighted by `count`.

Each point has two representations: the arrays `places` (ascending indices) and `values` of its stored
coordinates, and the MLlib vector `features`.
"""

import math
from functools import reduce

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_EXTRA_COPIES = 2_000
_MAX_REFINEMENT_PASSES = 200


def sparse_features(num_features: int) -> Column:
    """Build a sparse vector from `places` and `values` via JSON, as Spark has no built-in function for this."""
    fields = (
        F.lit(0).alias("type"),
        F.lit(num_features).alias("size"),
        F.col("places").alias("indices"),
        "values",
    )
    vector_json = F.to_json(F.struct(F.struct(*fields).alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def fit_weighted(
    points: DataFrame, k: int, tolerance: float, starts: int = 1
) -> KMeansModel:
    """Fit k-means on `features` `starts` times and return the best model, which may have fewer than `k` centers.

    MLlib ignores weights when initializing centers, so high-weight points are first replicated, with
    the weight divided among the copies.
    """
    num_copies = F.ceil(
        F.col("count") / points.agg(F.sum("count")).first()[0] * _EXTRA_COPIES
    ).cast("int")
    replicated_df = points.select(
        "features",
        F.explode(F.array_repeat(F.col("count") / num_copies, num_copies)).alias(
            "weight"
        ),
    )
    # The block solver fails when there are fewer distinct points than centers.
    kmeans = KMeans(k=k, weightCol="weight", maxIter=40, tol=tolerance, solver="row")
    models = (kmeans.setSeed(seed).fit(replicated_df) for seed in range(starts))
    return min(models, key=lambda model: model.summary.trainingCost)


def nearest_center(centers: list[list[float]]) -> Column:
    """Return a struct of the squared `distance` to a point's nearest center and that center's index, `cluster`."""

    def sum_of_squares(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)

    def distance_to_center(center: Column, index: Column) -> Column:
        center_values = F.transform("places", lambda i: center[i])
        # Contribution of the dimensions the point does not store. Both sums use the same order, so this is
        # exactly 0 for a dense point.
        remainder = squared_norms[index] - sum_of_squares(center_values)
        distance = (
            sum_of_squares(F.zip_with("values", center_values, lambda a, b: a - b))
            + remainder
        )
        return F.struct(distance.alias("distance"), index.alias("cluster"))

    squared_norm_values = [
        reduce(lambda acc, x: acc + x * x, center, 0.0) for center in centers
    ]
    squared_norms = F.lit(squared_norm_values).cast("array<double>")
    return F.array_min(
        F.transform(
            F.from_json(F.lit(str(centers)), "array<array<double>>"), distance_to_center
        )
    )


def find_clusters(
    points: DataFrame, k: int, tolerance: float, starts: int = 1
) -> list[tuple[list[float], int]]:
    """Return `k` sorted (center, total `count`) pairs, or one per distinct point if there are fewer.

    Every cluster is non-empty and its center is within `tolerance` of its weighted mean. MLlib
    guarantees neither, so its result is checked and refined if necessary.
    """
    if points.isEmpty():
        return []
    centers = sorted(
        center.tolist()
        for center in fit_weighted(points, k, tolerance / 2, starts).clusterCenters()
    )
    for _ in range(_MAX_REFINEMENT_PASSES):
        clusters = _describe_clusters(points, centers)
        outliers = sorted(
            (row.farthest for row in clusters if row.divisible), reverse=True
        )
        new_centers = [
            Vectors.sparse(len(centers[0]), *outlier.point).toArray().tolist()
            for outlier in outliers[: k - len(clusters)]
        ]
        if not new_centers and all(
            math.dist(centers[row.cluster], row.mean) <= tolerance for row in clusters
        ):
            return sorted((centers[row.cluster], row.size) for row in clusters)
        centers = sorted(
            [row.mean.toArray().tolist() for row in clusters] + new_centers
        )
    raise RuntimeError(f"k-means did not settle to within {tolerance}")


def _describe_clusters(points: DataFrame, centers: list[list[float]]) -> list[Row]:
    """Collect one row of summary statistics per non-empty cluster."""
    point = F.struct("places", "values")
    return (
        points.select("*", F.inline(F.array(nearest_center(centers))))
        .groupBy("cluster")
        .agg(
            F.sum("count").alias("size"),
            Summarizer.mean(F.col("features"), F.col("count").cast("double")).alias(
                "mean"
            ),
            F.max(F.struct("distance", point.alias("point"))).alias("farthest"),
            (F.min(point) != F.max(point)).alias("divisible"),
        )
        .collect()
    )
