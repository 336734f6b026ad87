"""Streaming jobs that process incoming typed requests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiclake.operators.joins import null_safe_join
from civiclake.reports.addresses import ADDRESS_COMPLAINT_KEYS
from civiclake.reports.filters import filter_not_null
from civiclake.schema import REQUEST_SCHEMA
from civiclake.sources.window import is_active
from civiclake.streaming.job import TableStreamJob


def _build_request_schema(*column_names: str) -> StructType:
    return StructType([REQUEST_SCHEMA[name] for name in column_names])


class ZipWeeklyWindows(TableStreamJob):
    """Counts active requests per ZIP code in seven-day sliding windows that start daily at midnight."""

    schema = _build_request_schema("created_date", "incident_zip", "status")
    keys = ("incident_zip", "window_start")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        active_df = filter_not_null(stream_df, "incident_zip").where(is_active())
        counts_df = active_df.groupBy(
            "incident_zip", F.window("created_date", "7 days", "1 day")
        ).count()
        window_bounds = (
            F.col(f"window.{bound}").cast("date").alias(f"window_{bound}")
            for bound in ("start", "end")
        )
        return counts_df.select("incident_zip", *window_bounds, "count")


class RepeatAddressAlerts(TableStreamJob):
    """Raises and updates alerts for addresses with more than `more_than` complaints of the same type.

    For each address and type, the table stores the count, the latest timestamp and only the earliest
    `more_than` + 1 timestamps, which are enough to determine when the threshold was exceeded.
    """

    schema = _build_request_schema("created_date", *ADDRESS_COMPLAINT_KEYS)
    keys = ADDRESS_COMPLAINT_KEYS

    def __init__(self, spark: SparkSession, table_dir: str, more_than: int = 3):
        super().__init__(spark, table_dir)
        self._more_than = more_than

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_not_null(stream_df, "incident_address", "created_date")

    def write(self, updates_df: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("long")
        total_count = F.col("complaint_count") + F.zeroifnull("stored.complaint_count")
        timestamps = F.sort_array(
            F.concat("earliest", F.coalesce("stored.earliest", F.array()))
        )
        merge_exprs = {
            "complaint_count": total_count,
            "last_created": F.greatest("last_created", "stored.last_created"),
            "earliest": F.slice(timestamps, 1, self._more_than + 1),
            "raised_in_batch": F.coalesce(
                "stored.raised_in_batch",
                F.when(total_count > self._more_than, batch_id_col),
            ),
        }
        columns = [
            *ADDRESS_COMPLAINT_KEYS,
            *(expr.alias(name) for name, expr in merge_exprs.items()),
            "updated_in_batch",
        ]
        audit_columns = {
            "raised_in_batch": F.lit(None).cast("long"),
            "updated_in_batch": batch_id_col,
        }
        self.table.update(
            self._summarize(updates_df).withColumns(audit_columns),
            lambda joined_df: joined_df.select(*columns),
            batch_id,
        )

    def alerts(self) -> DataFrame:
        """Return the current alerts, with the IDs of the batches that raised and last updated each one."""
        alerts_df = self.table.read().where(F.col("raised_in_batch").isNotNull())
        reached_at = F.col("earliest")[self._more_than].alias("reached_at")
        audit_columns = ("raised_in_batch", "updated_in_batch")
        return alerts_df.select(
            *ADDRESS_COMPLAINT_KEYS,
            "complaint_count",
            reached_at,
            "last_created",
            *audit_columns,
        )

    def _summarize(self, requests_df: DataFrame) -> DataFrame:
        """Aggregate requests by address and complaint type. Spark also applies the rank limit before the shuffle."""
        rank = F.row_number().over(
            Window.partitionBy(*ADDRESS_COMPLAINT_KEYS).orderBy("created_date")
        )
        first_n_df = requests_df.withColumn("rank", rank).where(
            F.col("rank") <= self._more_than + 1
        )
        earliest_df = first_n_df.groupBy(*ADDRESS_COMPLAINT_KEYS).agg(
            F.sort_array(F.collect_list("created_date")).alias("earliest")
        )
        totals_df = requests_df.groupBy(*ADDRESS_COMPLAINT_KEYS).agg(
            F.count("*").alias("complaint_count"),
            F.max("created_date").alias("last_created"),
        )
        return null_safe_join(totals_df, earliest_df, ADDRESS_COMPLAINT_KEYS)
