"""The datasets and state that load jobs maintain under one root directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.clock import timestamp_ntz_literal
from civiclake.loads.run_log import RunLog, RunReport
from civiclake.storage.raw_archive import RawArchive
from civiclake.storage.request_table import RequestTable


class Lake:
    """The request table, raw archive, run log and quarantine. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, database: str = "civic"):
        self.spark = spark
        self.root = root
        self.table = RequestTable(spark, root, database)
        self.archive = RawArchive(spark, root)
        self.runs = RunLog(spark, f"{root}/state/runs")

    def status(self) -> DataFrame:
        """Return row_count and distinct_keys per month partition, with the saved cursor as cursor_after."""
        cursor = self.runs.cursor()
        cursor_time = (
            timestamp_ntz_literal(cursor.created_date)
            if cursor
            else F.lit(None).cast("timestamp_ntz")
        )
        return (
            self.table.open()
            .contents()
            .drop("first_created", "last_created")
            .withColumn("cursor_after", cursor_time)
        )

    @contextmanager
    def archived_run(
        self, mode: str, records: DataFrame, run_time: datetime | None = None
    ) -> Iterator[None]:
        """Archive `records` and, if the `with` block succeeds, log the run without advancing the cursor.

        `run_time` defaults to the latest published_at. Empty input is neither archived nor logged.
        """
        count, last_published = records.agg(F.count("*"), F.max("published_at")).first()
        batch = (
            self.archive.write(records, (run_time or last_published).date())
            if count
            else None
        )
        yield
        if batch:
            self.runs.record(
                RunReport(
                    mode,
                    run_time or last_published,
                    None,
                    count,
                    False,
                    self.runs.cursor(),
                    batch,
                )
            )

    def quarantine(self, rows: DataFrame, kind: str) -> None:
        """Append input that could not be loaded to the quarantine for manual inspection."""
        rows.hint("rebalance").write.parquet(
            f"{self.root}/quarantine/{kind}", mode="append"
        )

    def quarantined(self, kind: str) -> DataFrame:
        """Read quarantined input of the given kind: "records" or "files"."""
        return self.spark.read.parquet(f"{self.root}/quarantine/{kind}")
