"""Request filters. Values are bound as literals, so user input is never interpreted as SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.clock import timestamp_ntz_literal, start_of_day
from civiclake.schema import ACTIVE_STATUSES, BOROUGHS, PARTITION_COLUMNS
from civiclake.storage.request_table import Month, RequestTable


def created_between(start_date: date, end_date: date) -> Column:
    """Return a predicate on created_date for an inclusive range of days. Supports Parquet predicate pushdown."""
    return F.col("created_date").between(
        timestamp_ntz_literal(start_of_day(start_date)),
        timestamp_ntz_literal(datetime.combine(end_date, time.max)),
    )


def filter_by_partition(
    requests: DataFrame, year: int | str, month: int | str | None = None
) -> DataFrame:
    """Filter to the partitions of one year, or of a single month in that year."""
    partition = Month.of(year, 1 if month is None else month)
    year_requests = requests.where(F.col("year") == partition.year)
    return (
        year_requests
        if month is None
        else year_requests.where(F.col("month") == partition.month)
    )


def filter_not_null(requests: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this is pushed down to the scan and keeps NaN."""
    for column in columns:
        requests = requests.where(F.col(column).isNotNull())
    return requests


@dataclass(frozen=True)
class RequestFilter:
    """Filter criteria selected in the dashboard.

    An empty list disables that filter, so nulls and unlisted values also match. The date range applies
    only if both dates are set. Dates are interpreted as midnight, so the rest of the `end` day is
    excluded unless `whole_end_day` is set.
    """

    boroughs: Sequence[str] = BOROUGHS
    statuses: Sequence[str] = ACTIVE_STATUSES
    start: date | None = None
    end: date | None = None
    whole_end_day: bool = False

    @classmethod
    def past_year(cls, today: date) -> RequestFilter:
        """Return the dashboard's default filter, covering the last 365 days."""
        return cls(start=today - timedelta(days=365), end=today)

    def apply(self, requests: DataFrame) -> DataFrame:
        """Return the requests that match this filter."""
        if self.boroughs:
            requests = requests.where(F.col("borough").isin(*self.boroughs))
        if self.statuses:
            requests = requests.where(F.col("status").isin(*self.statuses))
        if self.start and self.end:
            end_time = datetime.combine(
                self.end, time.max if self.whole_end_day else time.min
            )
            requests = requests.where(
                F.col("created_date").between(
                    timestamp_ntz_literal(start_of_day(self.start)),
                    timestamp_ntz_literal(end_time),
                )
            )
        return requests

    def read(self, table: RequestTable) -> DataFrame:
        """Read matching rows from a loaded table, pruning its monthly partitions, which derive from created_date."""
        requests = table.read()
        if self.start and self.end:
            start_month, end_month = (
                "".join(Month.of(day.year, day.month)) for day in (self.start, self.end)
            )
            requests = requests.where(
                F.concat(*PARTITION_COLUMNS).between(start_month, end_month)
            )
        return self.apply(requests)
