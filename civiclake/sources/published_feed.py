"""Feed source backed by a table of published record versions."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.clock import timestamp_ntz_literal
from civiclake.operators.ordering import top_n_rows
from civiclake.operators.ranking import get_last_per_key
from civiclake.schema import RECORD_SCHEMA
from civiclake.sources.records import parse_readable_records
from civiclake.sources.window import LoadWindow, load_order
from civiclake.storage.scratch import materialize

PUBLICATION_ORDER = ("published_at", "record_id")

# Broadcast threshold for a window's keys, compared with measured key bytes plus per-record hash table overhead.
BROADCAST_WINDOW_BYTES = 32 * 1024 * 1024
_BYTES_PER_ENTRY = 48


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest published version of each key, excluding records with a null key."""
    return get_last_per_key(
        versions_df.where(F.col("unique_key").isNotNull()),
        ["unique_key"],
        PUBLICATION_ORDER,
    )


class PublishedFeed:
    """Point-in-time view of the feed: the latest version of each key, plus all records with a null key.

    The fields used to select records are parsed once into an index without payloads. A run shuffles
    only the versions of keys that appear in its window, and reads only the selected payloads.
    """

    def __init__(self, records: DataFrame):
        self._records = records.select(*RECORD_SCHEMA.names)

    def take(
        self, window: LoadWindow, published_by: datetime, limit: int | None = None
    ) -> DataFrame:
        """Return the oldest `limit` current records in the window as record_id, published_at and payload."""
        published_df = self._index.where(
            F.col("published_at") <= timestamp_ntz_literal(published_by)
        )
        window_df = published_df.where(window.condition())
        key = F.col("unique_key")
        record_id = F.col("record_id")
        row_count, key_bytes, *bounds = window_df.agg(
            F.count("*"),
            F.sum(F.octet_length(key)),
            F.min(key),
            F.max(key),
            F.min(record_id),
            F.max(record_id),
        ).first()
        can_broadcast = (
            key_bytes or 0
        ) + row_count * _BYTES_PER_ENTRY <= BROADCAST_WINDOW_BYTES

        # A version outside the window can still supersede one inside it. If there are too many keys to broadcast,
        # filter by key range only; partial aggregation reduces a hot key's versions before the shuffle.
        versions_df = published_df.where(key.between(*bounds[:2]))
        if can_broadcast:
            versions_df = versions_df.join(
                F.broadcast(window_df.select(key)), "unique_key", "left_semi"
            )
        batch_df = (
            get_latest_versions(versions_df)
            .where(window.condition())
            .unionByName(window_df.where(key.isNull()))
        )
        if limit is not None and limit < row_count:
            batch_df = top_n_rows(batch_df, load_order(), limit)

        ids_df = batch_df.select(*PUBLICATION_ORDER)
        raw_df = self._records.where(record_id.between(*bounds[2:]))
        records = raw_df.join(
            F.broadcast(ids_df) if can_broadcast else ids_df,
            list(PUBLICATION_ORDER),
            "left_semi",
        )
        return records.select(*RECORD_SCHEMA.names)

    @cached_property
    def _index(self) -> DataFrame:
        versions_df = parse_readable_records(
            self._records, ["unique_key", "created_date", "status"]
        )
        return materialize(versions_df.drop("payload"), "feed-index")
