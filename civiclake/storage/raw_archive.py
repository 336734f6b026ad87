"""Raw archive that stores every feed record as received, so that the table can be rebuilt."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.clock import next_run_date, run_time_on
from civiclake.functions.text import is_non_empty
from civiclake.schema import RECORD_SCHEMA
from civiclake.storage.paths import ClusterPath, OwnedFolder

_BATCH_IN_PATH = r"/(raw/\d{4}/\d\d/\d\d/[^/]+)/[^/]+$"
_PARALLEL_MOVES = 8


def _format_date_folder(run_date: date) -> str:
    return "raw/" + run_date.isoformat().replace("-", "/")


class RawArchive:
    """Stores batches of raw records in `root/raw/YYYY/MM/DD/<batch>`, partitioned by run date.

    Each batch has its own directory, so runs on the same date never conflict. Payloads are stored
    in a Parquet column, which preserves line breaks and malformed text byte for byte.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = ClusterPath(spark, root)
        self._own: dict[str, OwnedFolder] = {}

    def write(self, df: DataFrame, run_date: date) -> str:
        """Archive one run's records and return the batch name."""
        batch = self._new_batch(run_date)
        df.select(*RECORD_SCHEMA.names).hint("rebalance").write.parquet(
            str(self._own[batch])
        )
        return batch

    def write_history(self, df: DataFrame) -> None:
        """Backfill the archive in one pass, assigning each payload to the first daily run after its publication."""
        self._write_days(
            df.where(is_non_empty("payload")).withColumn(
                "run_date", next_run_date("published_at")
            )
        )

    def write_array_files(self, files_df: DataFrame) -> None:
        """Archive files (file_id, run_date, body) in one pass, storing each body as one payload under its run date."""
        timestamped_df = files_df.withColumn("published_at", run_time_on("run_date"))
        self._write_days(
            timestamped_df.withColumnsRenamed(
                {"file_id": "record_id", "body": "payload"}
            )
        )

    def own_batches(self, before: date) -> list[str]:
        """Return the batches written by this instance with a run date earlier than `before`."""
        return [batch for batch in self._own if batch < _format_date_folder(before)]

    def expire(self, before: date) -> None:
        """Delete the batches returned by `own_batches(before)`. Batches written by other runs are never deleted."""
        for batch in self.own_batches(before):
            self._own.pop(batch).remove()

    def read(self, prefix: str = "raw") -> DataFrame:
        """Read the whole archive, or one year, month or day, adding batch, folder and run_date columns."""
        base_path = self._root / prefix
        base_path.make_folder()
        reader = self._spark.read.schema(RECORD_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return (
            reader.parquet(str(base_path))
            .withColumn(
                "batch", F.regexp_extract("_metadata.file_path", _BATCH_IN_PATH, 1)
            )
            .withColumn("folder", F.substring_index("batch", "/", 4))
            .withColumn(
                "run_date",
                F.translate(F.substring_index("folder", "/", -3), "/", "-").cast(
                    "date"
                ),
            )
        )

    def inventory(self) -> DataFrame:
        """Return the directory, record count, distinct payload count and total payload bytes per run date."""
        payload_counts_df = self.read().groupBy("run_date", "folder", "payload").count()
        return payload_counts_df.groupBy("run_date", "folder").agg(
            F.sum("count").alias("records"),
            F.count("*").alias("distinct_payloads"),
            F.sum(F.col("count") * F.octet_length("payload")).alias("payload_bytes"),
        )

    def _new_batch(self, run_date: date) -> str:
        batch_dir = OwnedFolder(
            self._spark, f"{self._root}/{_format_date_folder(run_date)}", "batch"
        )
        batch = f"{_format_date_folder(run_date)}/{batch_dir.name}"
        self._own[batch] = batch_dir
        return batch

    def _write_days(self, df: DataFrame) -> None:
        staging_dir = (self._root / "raw").make_temporary_folder("_staging")
        rebalanced_df = df.select(*RECORD_SCHEMA.names, "run_date").hint(
            "rebalance", "run_date"
        )
        rebalanced_df.write.parquet(
            str(staging_dir), mode="append", partitionBy="run_date"
        )

        # Spark names partition directories run_date=..., so move each one into the YYYY/MM/DD layout after the write.
        def publish_partition(partition_name: str) -> None:
            batch = self._new_batch(
                date.fromisoformat(partition_name.removeprefix("run_date="))
            )
            (staging_dir / partition_name).move_to(self._own[batch])

        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(publish_partition, staging_dir.names()))
