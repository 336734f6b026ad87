"""Base classes for defining and running streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from civiclake.session import temporary_settings
from civiclake.storage.keyed_table import KeyedTable

FILES_PER_BATCH = 1_000

# Jobs never drop late data, so there is no watermark to evict state. RocksDB keeps the state off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Streams Parquet files with the given `schema`, transforms them, and writes the updated rows."""

    schema: StructType

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming query, which runs in update output mode."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of results. Spark replays the last batch after a failure."""

    def start(
        self,
        input_dir: str,
        checkpoint_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from `checkpoint_dir`.

        `every` is the trigger interval for polling `input_dir`, such as "5 minutes". If omitted, the job
        processes the available files and stops. `state_partitions` only takes effect on the first run.
        """
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        writer = (
            self.transform(reader.parquet(input_dir))
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        partition_settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        # A streaming query copies the session settings on startup, so they can be restored immediately.
        with temporary_settings(self.spark, _STATE_SETTINGS | partition_settings):
            return writer.start()


class TableStreamJob(StreamJob):
    """Maintains a table in `table_dir` with one row per `keys`, applying each batch exactly once."""

    keys: Sequence[str]

    def __init__(self, spark: SparkSession, table_dir: str):
        super().__init__(spark)
        self.table = KeyedTable(spark, table_dir, self.keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        committed_batch_id = self.table.progress()
        if committed_batch_id is None or batch_id > committed_batch_id:
            self.write(batch_df, batch_id)
        elif batch_id == committed_batch_id:
            # The batch is already in the table, but Spark only commits its state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the table holds batch {committed_batch_id}, but the checkpoint is only at {batch_id}"
            )

    def write(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the changed rows and record `batch_id` as the table's progress in the same commit."""
        self.table.merge(updates_df, batch_id)
