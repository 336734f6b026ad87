"""Runs user SQL queries against the request table and caches the results."""

import math
import time
from collections.abc import Mapping
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame

from civiclake.storage.request_table import RequestTable
from civiclake.storage.scratch import checkpoint


class SqlCache:
    """Caches query results until the table version changes or `max_age` elapses.

    The TTL covers changes that the table cannot detect, such as files added by external tools.
    """

    def __init__(self, table: RequestTable, max_age: timedelta = timedelta(hours=1)):
        self._table = table
        self._max_age = max_age.total_seconds()
        self._version: int | None = None
        self._expires = -math.inf
        self._results: dict[tuple[str, str], DataFrame] = {}

    def run(self, sql: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run `sql` or return its cached result. `parameters` are bound to `:name` markers, never interpolated."""
        version = self._table.open().version()
        now = time.monotonic()
        if version != self._version or now >= self._expires:
            # Results are only as fresh as the file listing they were computed from, so they all expire with it.
            self._table.discover_partitions()
            self._results.clear()
            self._version, self._expires = version, now + self._max_age

        parameters = dict(sorted((parameters or {}).items()))
        cache_key = (sql, repr(parameters))
        if cache_key not in self._results:
            self._results[cache_key] = checkpoint(
                self._table.spark.sql(sql, args=parameters)
            )
        return self._results[cache_key]
