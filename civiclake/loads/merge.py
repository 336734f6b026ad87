"""Idempotent appends and upserts of typed rows into the request table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.clock import timestamp_ntz_literal
from civiclake.loads.columns import extract_string_fields
from civiclake.loads.lake import Lake
from civiclake.operators.key_filter import KeyBloomFilter
from civiclake.operators.ranking import get_first_per_key
from civiclake.schema import COLUMNS, PARTITION_COLUMNS
from civiclake.session import temporary_settings
from civiclake.sources.published_feed import get_latest_versions
from civiclake.sources.records import drop_undated, normalize, parse_readable_records
from civiclake.storage.request_table import (
    Month,
    RequestTable,
    arranged_by_month,
    in_months,
    collect_months,
)
from civiclake.storage.scratch import materialize

# Broadcast threshold for a batch's keys: their measured size plus per-key hash table overhead.
BROADCAST_KEY_BYTES = 32 * 1024 * 1024
_BYTES_PER_ENTRY = 32

# One open writer per month partition lets a task copy unchanged rows without sorting and spilling them.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@dataclass(frozen=True)
class _BatchBounds:
    """Key and partition statistics for a batch, used to prune the table scan."""

    least_key: str | None
    greatest_key: str | None
    key_bytes: int
    keyless_months: list[Month]

    @classmethod
    def of(cls, batch: DataFrame) -> _BatchBounds:
        min_key, max_key, key_bytes, months = batch.agg(
            F.min("unique_key"),
            F.max("unique_key"),
            F.sum(F.octet_length("unique_key") + _BYTES_PER_ENTRY),
            F.collect_set(F.when(F.isnull("unique_key"), F.struct(*PARTITION_COLUMNS))),
        ).first()
        return cls(
            min_key, max_key, key_bytes or 0, [Month(*month) for month in months]
        )

    @property
    def is_small(self) -> bool:
        return self.key_bytes <= BROADCAST_KEY_BYTES


def deduplicate_requests(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Deduplicate requests, keeping the first row of each according to `order`."""
    return get_first_per_key(
        rows.select("*", _fallback_dedup_key()), ["unique_key", "content"], order
    ).drop("content")


def append_missing(table: RequestTable, batch: DataFrame) -> None:
    """Append the requests in `batch` that are not yet in the table, leaving existing rows unchanged.

    `batch` must not contain duplicate keys. It is read more than once, so it should be cached.
    """
    batch = batch.select(*COLUMNS)
    has_key = F.col("unique_key").isNotNull()
    keyed = batch.where(has_key)
    keyless = get_first_per_key(
        batch.where(~has_key).select("*", _fallback_dedup_key()),
        ["content"],
        ["location"],
    )

    if table.open().months():
        stored = table.read()
        bounds = _BatchBounds.of(batch)
        stored_keys = (
            _find_candidate_duplicates(stored, keyed, bounds)
            .select("unique_key")
            .distinct()
        )
        keyed = keyed.join(
            F.broadcast(stored_keys) if bounds.is_small else stored_keys,
            "unique_key",
            "left_anti",
        )
        stored_keyless = stored.where(
            ~has_key & in_months(bounds.keyless_months)
        ).select(_fallback_dedup_key())
        keyless = keyless.join(stored_keyless.distinct(), "content", "left_anti")

    table.append(keyed.unionByName(keyless.drop("content")))


def latest_dated_records(records: DataFrame) -> DataFrame:
    """Select the upsert input: for each key, the latest record that has a created_date."""
    dated = drop_undated(
        parse_readable_records(records, ["unique_key", "created_date"])
    )
    return get_latest_versions(dated).select(*records.columns)


def upsert_into_lake(lake: Lake, records: DataFrame, now: datetime) -> None:
    """Upsert the records published up to `now`, archiving and logging the run so that it can be replayed."""
    latest = materialize(
        latest_dated_records(
            records.where(F.col("published_at") <= timestamp_ntz_literal(now))
        ),
        "upserted",
    )
    with lake.archived_run("upsert", latest, now):
        upsert_latest(lake.table, latest)


def upsert_latest(table: RequestTable, records: DataFrame) -> None:
    """Upsert the latest dated version of each key in `records`, replacing all stored rows with that key.

    Only month partitions with changes are rewritten, so repeating an upsert writes nothing.
    An added column takes the incoming value if it is a JSON string and otherwise keeps its stored value.
    """
    added = table.added_columns()
    versions = normalize(
        latest_dated_records(records).withColumn("added", extract_string_fields(added))
    )
    updates = materialize(versions.select(*COLUMNS, "added"), "updates")
    stored = table.open().read()
    bounds = _BatchBounds.of(updates)
    candidates = _find_candidate_duplicates(stored, updates, bounds)
    key_filter = None if bounds.is_small else KeyBloomFilter.of(updates, "unique_key")
    stored_summary = _summarize_stored_by_key(
        key_filter.passed(candidates) if key_filter else candidates, added
    )
    changed_months = _changed_months(updates, stored_summary)
    if not changed_months:
        return

    # In a partition that is being rewritten anyway, a no-op update simply replaces the identical stored row.
    rows = stored.where(in_months(changed_months))
    incoming = updates.where(in_months(changed_months))
    if added:
        incoming = _join_updates_to_stored(incoming, stored_summary)
    incoming = incoming.select(
        *COLUMNS,
        *(F.col("added")[index].alias(name) for index, name in enumerate(added)),
    )
    # Retained rows are already partitioned by month when read, so they need no shuffle.
    if key_filter:
        retained = key_filter.rejected(rows)
        incoming = incoming.unionByName(
            key_filter.strangers(rows, spread="_metadata.row_index")
        )
    else:
        retained = rows.join(
            F.broadcast(updates.select("unique_key")), "unique_key", "left_anti"
        )
    with temporary_settings(table.spark, _UNSORTED_WRITE):
        table.replace_months(
            changed_months, retained.unionByName(arranged_by_month(incoming))
        )


def _compute_row_digests(rows: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Hash rows for change detection, returning unique_key, `_digest`, `_folder` and the `carried` columns."""
    row_json = F.to_json(
        F.struct(*COLUMNS), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    digest = F.unhex(F.sha2(row_json, 256))
    partition = F.struct(*PARTITION_COLUMNS)
    return rows.select(
        "unique_key", digest.alias("_digest"), partition.alias("_folder"), *carried
    )


def _summarize_stored_by_key(stored: DataFrame, added: Sequence[str]) -> DataFrame:
    """Aggregate stored rows by key.

    `sole` is the row digest if the key has exactly one row, `months` lists its partitions, and `held`
    contains its stored values for the `added` columns.
    """
    by_key = _compute_row_digests(stored, added).groupBy("unique_key")
    return by_key.agg(
        F.when(F.count("*") == 1, F.max("_digest")).alias("sole"),
        F.collect_set("_folder").alias("months"),
        F.array(*map(F.max, added)).cast("array<string>").alias("held"),
    )


def _join_updates_to_stored(updates: DataFrame, stored_summary: DataFrame) -> DataFrame:
    """Left join updates to the per-key summary, filling nulls in `added` with the stored values."""
    coalesced = F.transform(
        "added", lambda value, index: F.coalesce(value, F.get("held", index))
    )
    return updates.join(stored_summary, "unique_key", "left").withColumn(
        "added", coalesced
    )


def _changed_months(updates: DataFrame, stored_summary: DataFrame) -> list[Month]:
    """Return the month partitions that gain or lose rows, ignoring updates identical to their key's only stored row."""
    joined = _join_updates_to_stored(
        _compute_row_digests(updates, ["added"]), stored_summary
    )
    changed = joined.where(
        ~F.col("_digest").eqNullSafe(F.col("sole")) | (F.col("added") != F.col("held"))
    )
    months = F.coalesce(F.array_append("months", F.col("_folder")), F.array("_folder"))
    return collect_months(changed.select(F.inline(months)))


def _fallback_dedup_key() -> Column:
    """Build a deduplication key for null-key requests from all columns except location, whose whitespace varies."""
    content = F.struct(*(name for name in COLUMNS if name != "location"))
    return F.when(F.isnull("unique_key"), content).alias("content")


def _find_candidate_duplicates(
    stored: DataFrame, batch: DataFrame, bounds: _BatchBounds
) -> DataFrame:
    """Find stored rows whose key may be in `batch`, without a shuffle. The result is exact for small batches.

    A key can be in any month partition, but keys increase over time, so the range filter skips most row groups.
    """
    in_range = stored.where(
        F.col("unique_key").between(bounds.least_key, bounds.greatest_key)
    )
    if not bounds.is_small:
        return in_range
    return in_range.join(
        F.broadcast(batch.select("unique_key")), "unique_key", "left_semi"
    )
