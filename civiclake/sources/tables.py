"""Readers for the input tables, each stored as a `<name>.parquet` file or directory under the data directory."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civiclake.schema import RECORD_SCHEMA, REQUEST_SCHEMA
from civiclake.storage.paths import ClusterPath

FEED_PAGE_SCHEMA = (
    "response_id bigint, fetch_id bigint, requested_at timestamp_ntz, page_offset bigint, "
    "page_limit int, attempt int, http_status int, body string"
)
ARCHIVE_FILE_SCHEMA = "file_id bigint, run_date date, body string"
LOAD_EVENT_SCHEMA = "event_id bigint, fired_at timestamp_ntz, event_json string"
DASHBOARD_FILTER_SCHEMA = "filter_id bigint, boroughs array<string>, statuses array<string>, start_date date, end_date date, zip_code string"

_SPLIT_BYTES = 128 * 1024 * 1024


def get_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the fully qualified path of an input table."""
    return str(ClusterPath(spark, f"{data_dir}/{table_name}.parquet"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed requests table, one row per stored copy of a request."""
    return _read(spark, data_dir, "requests", REQUEST_SCHEMA)


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed, one row per published version of a request."""
    return repartition_if_small(_read(spark, data_dir, "feed_records", RECORD_SCHEMA))


def feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded responses of the paginated feed, one row per HTTP call."""
    return repartition_if_small(_read(spark, data_dir, "feed_pages", FEED_PAGE_SCHEMA))


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived batches, one row per JSON array file."""
    return repartition_if_small(
        _read(spark, data_dir, "archive_files", ARCHIVE_FILE_SCHEMA)
    )


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the load invocation events, each with its options as JSON."""
    return _read(spark, data_dir, "load_events", LOAD_EVENT_SCHEMA)


def dashboard_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved dashboard filters."""
    return _read(spark, data_dir, "dashboard_filters", DASHBOARD_FILTER_SCHEMA)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table with too few input splits to use every core, ahead of expensive per-row work.

    Large tables already have enough splits and are not shuffled.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        len(files) < cores
        and sum(ClusterPath(spark, unquote(file)).size() for file in files)
        < cores * _SPLIT_BYTES
    ):
        return df.repartition(cores, "_metadata.row_index")
    return df


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        get_table_path(spark, data_dir, table_name)
    )
