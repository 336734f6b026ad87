"""Load windows and cursors that define which records a load reads from its feed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.clock import timestamp_ntz_literal, start_of_day
from civiclake.schema import ACTIVE_STATUSES


def is_active() -> Column:
    """Return a predicate matching requests with an active status."""
    return F.col("status").isin(*ACTIVE_STATUSES)


def load_order() -> list[Column]:
    """Return the total sort order for loads: created_date, then unique_key (nulls last), then record_id."""
    return [
        F.col("created_date"),
        F.isnull("unique_key").alias("keyless"),
        F.col("unique_key"),
        F.col("record_id"),
    ]


@dataclass(frozen=True)
class Cursor:
    """Position of the last loaded record, or just the run time if the load was empty."""

    created_date: datetime
    unique_key: str | None = None
    record_id: int | None = None


@dataclass(frozen=True)
class LoadWindow:
    """Selects active requests created from `start` to `end`, resuming past the `after` cursor if one is set."""

    start: datetime
    end: datetime
    includes_start: bool = True
    after: Cursor | None = None

    @classmethod
    def lookback(cls, days: int, run_time: datetime) -> LoadWindow:
        """Create a window starting at midnight, `days` days before the run."""
        return cls(start_of_day(run_time.date() - timedelta(days=days)), run_time)

    @classmethod
    def from_next_second(cls, cursor: Cursor, run_time: datetime) -> LoadWindow:
        """Create a window starting one second after the cursor, exclusive.

        Records with the cursor's timestamp, or up to one second later, are skipped.
        """
        offset = min(timedelta(seconds=1), datetime.max - cursor.created_date)
        return cls(cursor.created_date + offset, run_time, includes_start=False)

    @classmethod
    def from_next_record(cls, cursor: Cursor, run_time: datetime) -> LoadWindow:
        """Create a window starting immediately after the cursor's record.

        No records are lost when a row limit splits a group with the same timestamp.
        """
        if cursor.record_id is None:
            return cls(cursor.created_date, run_time, includes_start=False)
        return cls(cursor.created_date, run_time, after=cursor)

    def condition(self) -> Column:
        """The window as a filter on status, created_date, unique_key and record_id."""
        created_date = F.col("created_date")
        start = timestamp_ntz_literal(self.start)
        meets_lower_bound = (
            created_date >= start if self.includes_start else created_date > start
        )
        if self.after:
            cursor_key = F.lit(self.after.unique_key).cast("string")
            cursor_position = F.struct(
                timestamp_ntz_literal(self.after.created_date).alias("created_date"),
                cursor_key.isNull().alias("keyless"),
                cursor_key.alias("unique_key"),
                F.lit(self.after.record_id).cast("long").alias("record_id"),
            )
            meets_lower_bound &= F.struct(*load_order()) > cursor_position
        return (
            is_active()
            & meets_lower_bound
            & (created_date <= timestamp_ntz_literal(self.end))
        )


class Feed(Protocol):
    """Interface for the record sources that a load can read from."""

    def take(
        self, window: LoadWindow, published_by: datetime, limit: int | None
    ) -> DataFrame:
        """Return the oldest `limit` current records in the window, one per key: record_id, published_at, payload."""
