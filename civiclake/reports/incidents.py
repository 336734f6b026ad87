"""Duplicate detection and incident clustering for requests of the same type, close in location and time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.geo import CITY_BOUNDS
from civiclake.operators.components import with_component_totals
from civiclake.operators.proximity import latest_earlier_neighbor, build_proximity_edges
from civiclake.reports.filters import filter_not_null

_REPORT_COLUMNS = {
    "unique_key": "key",
    "created_date": "time",
    "complaint_type": "kind",
}


def find_likely_duplicates(
    requests: DataFrame,
    radius_meters: float = 100,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return reports preceded by a nearby report of the same type, with the key and time of the latest match."""
    return latest_earlier_neighbor(
        _select_valid_reports(requests), CITY_BOUNDS, radius_meters, lookback
    ).select(
        *(F.col(alias).alias(name) for name, alias in _REPORT_COLUMNS.items()),
        "earlier_key",
        F.col("earlier_time").alias("earlier_created"),
    )


def cluster_incidents(
    requests: DataFrame,
    radius_meters: float = 100,
    max_gap: timedelta = timedelta(minutes=60),
) -> DataFrame:
    """Assign each key to an incident: a connected component of nearby reports, identified by its smallest key."""
    reports = _select_valid_reports(requests)
    vertices = reports.groupBy("key").agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    incidents = with_component_totals(
        vertices,
        "key",
        build_proximity_edges(reports, CITY_BOUNDS, radius_meters, max_gap),
        incident_key=F.min("key"),
        incident_size=F.count("*"),
        first_created=F.min("first"),
        last_created=F.max("last"),
    )
    return incidents.drop("first", "last").withColumnRenamed("key", "unique_key")


def _select_valid_reports(requests: DataFrame) -> DataFrame:
    """Select requests within the city bounds that have a non-null key, creation time and complaint type."""
    valid_requests = filter_not_null(requests, *_REPORT_COLUMNS).where(
        CITY_BOUNDS.contains_point()
    )
    return valid_requests.select(
        *_REPORT_COLUMNS, "latitude", "longitude"
    ).withColumnsRenamed(_REPORT_COLUMNS)
