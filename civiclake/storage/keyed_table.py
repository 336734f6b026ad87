"""Derived tables that jobs maintain incrementally through batch upserts."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiclake.operators.joins import null_safe_join
from civiclake.operators.ranking import get_last_per_key
from civiclake.storage.journal import Journal
from civiclake.storage.paths import ClusterPath, generate_unique_name
from civiclake.storage.scratch import cached

# Maximum number of batch keys to broadcast, as 8-byte hashes.
BROADCAST_HASHES = 2_000_000


class KeyedTable:
    """Single-writer, merge-on-read Parquet table with one current row per key.

    A merge writes only the upserted rows to a new directory and commits by recording it in the journal.
    Its cost therefore scales with the batch rather than the table, and an interrupted merge is invisible
    to readers. Reads return the latest row per key. Parts are compacted once their count exceeds `max_parts`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], max_parts: int = 16
    ):
        self.keys = list(keys)
        self._spark = spark
        self._folder = ClusterPath(spark, folder)
        self._journal = Journal(spark, f"{folder}/journal")
        self._max_parts = max_parts

    def exists(self) -> bool:
        return self._journal.latest() is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later writes."""
        state = self._journal.latest()
        if state is None:
            raise FileNotFoundError(f"nothing has been written to {self._folder}")
        versions = self._read_parts(state["parts"], state["schema"])
        return (versions if len(state["parts"]) == 1 else self._newest(versions)).drop(
            "_version"
        )

    def progress(self) -> Any:
        """Return the input checkpoint saved by the last write, or None before the first write."""
        return (self._journal.latest() or {}).get("progress")

    def replace(self, rows: DataFrame, progress: Any = None) -> None:
        """Overwrite the table with `rows`, which must be unique by key."""
        self._commit(rows, progress, keep_stored=False)

    def merge(self, rows: DataFrame, progress: Any = None) -> None:
        """Upsert `rows`, which must be unique by key. `progress` (any JSON value) is saved in the same commit."""
        self._commit(rows, progress, keep_stored=True)

    def update(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        progress: Any = None,
    ) -> None:
        """Join `rows` to the table's current rows, apply `combine` and upsert the result.

        `combine` receives each key's current row in the `stored` struct column, which is null for new keys.
        `rows` must be unique by key and have the same columns as the table.
        """
        state = self._journal.latest()
        if state is None:
            self.merge(
                combine(rows.withColumn("stored", F.lit(None).cast(rows.schema))),
                progress,
            )
            return
        with cached(rows):
            versions = self._read_parts(state["parts"], state["schema"])
            # For a small batch, filter the scan with a broadcast semi join to avoid shuffling the whole table.
            if rows.count() <= BROADCAST_HASHES:
                key_hashes = rows.select(F.xxhash64(*self.keys).alias("_hash"))
                versions = versions.join(
                    F.broadcast(key_hashes),
                    F.xxhash64(*self.keys) == F.col("_hash"),
                    "left_semi",
                )
            stored_df = self._newest(versions).select(
                *self.keys, F.struct(*rows.columns).alias("stored")
            )
            self.merge(
                combine(null_safe_join(rows, stored_df, self.keys, "left")), progress
            )

    def add_counts(self, counts_df: DataFrame, progress: Any = None) -> None:
        """Upsert `counts_df`, which must be unique by key, adding each `count` to the stored count."""
        total = (F.col("count") + F.zeroifnull("stored.count")).alias("count")
        self.update(
            counts_df, lambda joined_df: joined_df.select(*self.keys, total), progress
        )

    def _commit(self, rows: DataFrame, progress: Any, keep_stored: bool) -> None:
        state = self._journal.latest() or {"entry_no": 0, "parts": []}
        versioned_df = rows.withColumn("_version", F.lit(state["entry_no"] + 1))
        schema = versioned_df.schema.jsonValue()
        parts = [
            *(state["parts"] if keep_stored else []),
            self._write_part(versioned_df),
        ]
        if len(parts) > self._max_parts:
            parts = self._combine(parts, schema)
        self._journal.append({"parts": parts, "schema": schema, "progress": progress})

    def _combine(self, parts: list[str], schema: dict[str, Any]) -> list[str]:
        """Compact the parts into one, skipping the oldest if it is larger than all the others combined."""
        oldest_size, *newer_sizes = [(self._folder / part).size() for part in parts]
        start_index = 1 if oldest_size > sum(newer_sizes) else 0
        return [
            *parts[:start_index],
            self._write_part(
                self._newest(self._read_parts(parts[start_index:], schema))
            ),
        ]

    def _write_part(self, rows: DataFrame) -> str:
        part = f"data/{generate_unique_name()}"
        rows.write.parquet(str(self._folder / part))
        return part

    def _read_parts(self, parts: list[str], schema: dict[str, Any]) -> DataFrame:
        paths = [str(self._folder / part) for part in parts]
        return self._spark.read.schema(StructType.fromJson(schema)).parquet(*paths)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return get_last_per_key(versions, self.keys, ["_version"])
