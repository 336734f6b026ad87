"""Imputation of missing request values from other data in the table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.parsing import parse_number
from civiclake.functions.strict_json import parse_array, parse_object, parse_struct
from civiclake.operators.joins import salted_join
from civiclake.operators.ranking import most_frequent
from civiclake.schema import BOROUGHS


def impute_boroughs_from_zip(requests: DataFrame) -> DataFrame:
    """Return rows with a null or invalid borough, adding an imputed filled_borough.

    The imputed value is the most frequent valid borough for the row's ZIP code, or null if there is none.
    """
    is_valid = F.col("borough").isin(*BOROUGHS)
    borough_counts = (
        requests.where(is_valid & F.col("incident_zip").isNotNull())
        .groupBy("incident_zip", "borough")
        .count()
    )
    borough_lookup = borough_counts.groupBy("incident_zip").agg(
        most_frequent("borough").alias("filled_borough")
    )
    invalid_rows = requests.where(F.isnull("borough") | ~is_valid).select(
        "unique_key", "incident_zip", "borough"
    )
    return salted_join(
        invalid_rows,
        borough_lookup,
        ["incident_zip"],
        spread=F.spark_partition_id(),
        how="left",
    )


def fill_coordinates_from_location(requests: DataFrame) -> DataFrame:
    """Return rows with a null coordinate, taking both coordinates from `location` if it parses as a point.

    The first matching format is used: an object with "coordinates" [longitude, latitude], an object
    with "latitude" and "longitude", or a plain [longitude, latitude] array.
    """
    location = F.col("location")
    parsed_locations = requests.where(
        F.isnull("latitude") | F.isnull("longitude")
    ).withColumns(
        {
            "nested": parse_struct(location, "coordinates array<string>")[
                "coordinates"
            ],
            "named": parse_object(location, ["latitude", "longitude"]),
            "bare": parse_array(location),
        }
    )
    point = F.coalesce(
        _parse_coordinate_pair(F.col("nested")),
        _parse_point(F.col("named.latitude"), F.col("named.longitude")),
        _parse_coordinate_pair(F.col("bare")),
    )
    return parsed_locations.withColumn("point", point).select(
        "unique_key",
        "created_date",
        F.coalesce("point.latitude", "latitude").alias("latitude"),
        F.coalesce("point.longitude", "longitude").alias("longitude"),
        F.col("point").isNotNull().alias("recovered"),
    )


def _parse_point(latitude_text: Column, longitude_text: Column) -> Column:
    latitude = parse_number(latitude_text)
    longitude = parse_number(longitude_text)
    has_coordinates = latitude.isNotNull() & longitude.isNotNull()
    return F.when(
        has_coordinates,
        F.struct(latitude.alias("latitude"), longitude.alias("longitude")),
    )


def _parse_coordinate_pair(pair: Column) -> Column:
    return F.when(F.array_size(pair) == 2, _parse_point(F.get(pair, 1), F.get(pair, 0)))
