"""Pre-aggregated daily counts that let the dashboard avoid a full scan of the request table."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.clock import day_of
from civiclake.sources.records import drop_undated
from civiclake.storage.keyed_table import KeyedTable

DIMENSIONS = ("borough", "status", "complaint_type")


class DailySummary:
    """Request counts by date, borough, status and complaint type, updated incrementally per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["date", *DIMENSIONS])

    def add_batch(self, batch_name: str, rows: DataFrame) -> bool:
        """Add rows with a created_date to the counts. Return False and skip the batch if it was already applied."""
        applied_batches = self._table.progress() or []
        if batch_name in applied_batches:
            return False
        counts = (
            drop_undated(rows)
            .groupBy(day_of("created_date").alias("date"), *DIMENSIONS)
            .count()
        )
        self._table.add_counts(counts, progress=[*applied_batches, batch_name])
        return True

    def read(self) -> DataFrame:
        return self._table.read()
