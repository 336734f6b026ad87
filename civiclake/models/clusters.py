"""Clustering of requests by location and of ZIP codes by complaint type distribution."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.geo import CITY_BOUNDS
from civiclake.models.kmeans import find_clusters, nearest_center, sparse_features
from civiclake.operators.joins import salted_join
from civiclake.operators.ordering import with_running_total
from civiclake.reports.filters import filter_not_null
from civiclake.session import create_local_df
from civiclake.storage.scratch import materialize

# The length of a degree of longitude in the city, in degrees of latitude.
LONGITUDE_SCALE = 0.76

_CENTER_TOLERANCE_DEGREES = 0.002
_PROFILE_TOLERANCE = 1e-6


def find_geo_centers(requests: DataFrame, k: int = 20) -> DataFrame:
    """Return up to `k` cluster centers of the geocoded requests with their counts, numbered south to north."""
    location_counts = (
        requests.where(CITY_BOUNDS.contains_point())
        .groupBy("latitude", "longitude")
        .count()
    )
    coordinates = F.array("latitude", F.col("longitude") * LONGITUDE_SCALE).alias(
        "values"
    )
    points = materialize(
        location_counts.select(F.lit([0, 1]).alias("places"), coordinates, "count"),
        "map-points",
    )
    clusters = find_clusters(
        points.withColumn("features", array_to_vector("values")),
        k,
        _CENTER_TOLERANCE_DEGREES,
    )
    centers = [
        (cluster_id, lat, scaled_lon / LONGITUDE_SCALE, size)
        for cluster_id, ((lat, scaled_lon), size) in enumerate(clusters)
    ]
    schema = "cluster_id int, latitude double, longitude double, count long"
    return create_local_df(requests.sparkSession, centers, schema)


def zip_profiles(requests: DataFrame, min_requests: int) -> DataFrame:
    """Return complaint type shares as a sparse `kmeans` point for each ZIP code with at least `min_requests`."""
    zip_type_counts = (
        filter_not_null(requests, "incident_zip", "complaint_type")
        .groupBy("incident_zip", "complaint_type")
        .count()
    )
    zip_type_counts = materialize(zip_type_counts, "zip-types")
    type_indices = with_running_total(
        zip_type_counts.select("complaint_type").distinct(),
        ["complaint_type"],
        F.lit(1),
        "number",
    )
    entries = F.sort_array(
        F.collect_list(F.struct(F.col("number").cast("int").alias("place"), "count"))
    )
    shares = F.transform("entries.count", lambda count: count / F.col("requests"))
    profiles = (
        salted_join(
            zip_type_counts, type_indices, ["complaint_type"], spread="incident_zip"
        )
        .groupBy("incident_zip")
        .agg(F.sum("count").alias("requests"), entries.alias("entries"))
        .where(F.col("requests") >= min_requests)
        .select(
            "incident_zip",
            "requests",
            F.col("entries.place").alias("places"),
            shares.alias("values"),
        )
    )
    return materialize(profiles, "zip-profiles").withColumn(
        "features", sparse_features(type_indices.count())
    )


def cluster_zip_codes(
    requests: DataFrame, k: int = 5, min_requests: int = 20
) -> DataFrame:
    """Cluster equally weighted ZIP codes by complaint type distribution, numbering clusters by their lowest ZIP."""
    profiles = zip_profiles(requests, min_requests)
    clusters = find_clusters(
        profiles.withColumn("count", F.lit(1)), k, _PROFILE_TOLERANCE, starts=3
    )
    assignments = profiles.withColumn(
        "cluster", nearest_center([center for center, _ in clusters])["cluster"]
    )
    min_zip_rows = (
        assignments.groupBy("cluster")
        .agg(F.min("incident_zip").alias("least"))
        .orderBy("least")
        .take(k)
    )
    ordered_clusters = F.lit([row.cluster for row in min_zip_rows]).cast("array<int>")
    cluster_id = (F.array_position(ordered_clusters, F.col("cluster")) - 1).cast("int")
    return assignments.select(
        "incident_zip", F.col("requests").alias("count"), cluster_id.alias("cluster_id")
    )
