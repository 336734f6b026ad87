"""JSON file readers for the load jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.sources.records import normalize

_RUN_DATE_IN_PATH = r"/(\d{4}/\d\d/\d\d)/[^/]+$"


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files into the table schema, dropping malformed lines."""
    return normalize(spark.read.text(path, recursiveFileLookup=True).toDF("payload"))


def read_array_files(spark: SparkSession, base_path: str) -> DataFrame:
    """Read files under `base_path`/YYYY/MM/DD, each holding one JSON array, as file_id, run_date and body.

    file_id is the file path. run_date is null for files outside a date directory.
    """
    files = spark.read.text(
        base_path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json*"
    )
    run_date_str = F.translate(
        F.regexp_extract("_metadata.file_path", _RUN_DATE_IN_PATH, 1), "/", "-"
    )
    return files.select(
        F.col("_metadata.file_path").alias("file_id"),
        run_date_str.try_cast("date").alias("run_date"),
        F.col("value").alias("body"),
    )
