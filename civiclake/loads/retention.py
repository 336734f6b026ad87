"""Apply the raw archive's retention policy and report what it deletes."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.loads.lake import Lake
from civiclake.sources.records import explode_array_payloads, parse_readable_records
from civiclake.storage.paths import generate_unique_name
from civiclake.storage.scratch import materialize

log = logging.getLogger(__name__)


def expire_array_files(
    lake: Lake, requests: DataFrame, retention_days: int = 7
) -> DataFrame:
    """Expire archived JSON arrays more than `retention_days` older than the latest run date (see `RawArchive.expire`).

    Returns one row per run_date with expired, files, files_left, bytes_freed, records and lost_keys
    (the number of keys found in neither `requests` nor a retained file). The counts are saved under
    `state/retention` before anything is deleted.
    """
    files = lake.archive.read()
    latest_date = files.agg(F.max("run_date")).first()[0] or date.max
    cutoff_date = latest_date - min(
        timedelta(days=retention_days), latest_date - date.min
    )
    is_expired = F.col("run_date") < cutoff_date
    files = files.withColumn(
        "goes", F.col("batch").isin(lake.archive.own_batches(before=cutoff_date))
    )

    bodies = files.select("run_date", "goes", F.col("payload").alias("body"))
    records = parse_readable_records(explode_array_payloads(bodies), ["unique_key"])
    keys = materialize(
        records.groupBy("run_date", "goes", "unique_key").count(), "archived-keys"
    )
    retained_keys = (
        requests.select("unique_key")
        .union(keys.where(~F.col("goes")).select("unique_key"))
        .distinct()
    )
    lost_keys = keys.where(F.col("goes") & F.isnotnull("unique_key")).join(
        retained_keys, "unique_key", "left_anti"
    )
    bytes_freed = F.when(F.col("goes"), F.octet_length("payload")).alias("bytes_freed")
    metric_rows = (
        files.select("run_date", F.lit(1).alias("files"), bytes_freed)
        .unionByName(
            keys.select("run_date", F.col("count").alias("records")),
            allowMissingColumns=True,
        )
        .unionByName(
            lost_keys.select("run_date", F.lit(1).alias("lost_keys")),
            allowMissingColumns=True,
        )
    )
    metric_columns = ("files", "bytes_freed", "records", "lost_keys")
    metrics = metric_rows.groupBy("run_date").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metric_columns)
    )
    metrics_path = f"{lake.root}/state/retention/{generate_unique_name()}"
    metrics.write.parquet(metrics_path)

    lake.archive.expire(before=cutoff_date)
    remaining = materialize(
        lake.archive.read().groupBy("run_date").count(), "files-left"
    )
    if overdue := remaining.where(is_expired).count():
        log.warning(
            "%d expired dates hold batches of earlier runs; leave those to the store's lifecycle rule",
            overdue,
        )
    report = lake.spark.read.parquet(metrics_path).join(remaining, "run_date", "left")
    files_left = F.zeroifnull("count").alias("files_left")
    return report.select(
        "run_date",
        is_expired.alias("expired"),
        "files",
        files_left,
        *metric_columns[1:],
    )
