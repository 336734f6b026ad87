"""Service request schemas and city-specific reference values."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Boroughs selectable in the dashboard, and the statuses that mark a request as active.
BOROUGHS = ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND")
ACTIVE_STATUSES = ("Open", "In Progress")

# Request fields, in table column order.
FIELDS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "incident_zip",
    "incident_address",
    "street_name",
    "address_type",
    "city",
    "facility_type",
    "status",
    "resolution_description",
    "resolution_action_updated_date",
    "community_board",
    "council_district",
    "bbl",
    "police_precinct",
    "borough",
    "latitude",
    "longitude",
    "location",
)
TIME_FIELDS = ("created_date", "closed_date", "resolution_action_updated_date")
COORDINATE_FIELDS = ("latitude", "longitude")
TEXT_FIELDS = tuple(
    name for name in FIELDS if name not in TIME_FIELDS + COORDINATE_FIELDS
)
PARTITION_COLUMNS = ("year", "month")
COLUMNS = FIELDS + PARTITION_COLUMNS

_TYPES = dict.fromkeys(TIME_FIELDS, TimestampNTZType()) | dict.fromkeys(
    COORDINATE_FIELDS, DoubleType()
)

REQUEST_SCHEMA = StructType(
    [StructField(name, _TYPES.get(name, StringType())) for name in COLUMNS]
)

# One published version of a request, with the raw JSON payload from the feed.
RECORD_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("published_at", TimestampNTZType()),
        StructField("payload", StringType()),
    ]
)
