"""Catalog DDL helpers that quote identifiers and string literals to prevent SQL injection."""

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from civiclake.storage.paths import ClusterPath


def quote_name(name: str) -> str:
    """Quote each part of a dotted identifier with backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_string_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(
    spark: SparkSession,
    name: str,
    location: str,
    comment: str = "City service requests",
) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_name(name)} "
        f"COMMENT {quote_string_literal(comment)} LOCATION {quote_string_literal(location)}"
    )


def create_external_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partitioned_by: Sequence[str] = (),
) -> None:
    """Create an external Snappy Parquet table if it does not exist. Raise if it exists at another location."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quote_name, partitioned_by))})"
        if partitioned_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({schema.toDDL()}) "
        f"USING parquet OPTIONS (compression 'snappy') {partition_clause} LOCATION {quote_string_literal(location)}"
    )
    metadata = json.loads(
        spark.sql(f"DESCRIBE EXTENDED {quote_name(name)} AS JSON").first()[0]
    )
    if str(ClusterPath(spark, metadata["location"])) != str(
        ClusterPath(spark, location)
    ):
        raise ValueError(
            f"{name} already stands for {metadata['location']}; use another database for {location}"
        )
