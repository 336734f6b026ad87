"""Client for the live feed, a rate-limited JSON API with offset pagination. HTTP calls run on the executors."""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.clock import timestamp_ntz_literal
from civiclake.operators.ranking import get_last_per_key
from civiclake.schema import ACTIVE_STATUSES, RECORD_SCHEMA
from civiclake.sources.paged_feed import (
    HTTP_SERVICE_UNAVAILABLE,
    MAX_ATTEMPTS,
    HTTP_OK,
    FeedError,
    summarize_fetches,
    extract_fetched_records,
    classify_pages,
)
from civiclake.sources.records import parse_readable_records
from civiclake.sources.tables import FEED_PAGE_SCHEMA
from civiclake.sources.window import LoadWindow
from civiclake.storage.scratch import allocate_scratch_path

# API constants: maximum page size, access token header, and a deterministic sort order.
MAX_PAGE_SIZE = 50_000
TOKEN_HEADER = "X-App-Token"
SERVER_ORDER = "created_date, unique_key, :id"


def build_server_filter(window: LoadWindow) -> str:
    """Translate the load window into the API's `$where` filter."""

    def quote_literal(text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    start = quote_literal(window.start.isoformat())
    end = quote_literal(window.end.isoformat())
    conditions = [
        f"status IN ({', '.join(map(quote_literal, ACTIVE_STATUSES))})",
        f"created_date {'>=' if window.includes_start else '>'} {start}",
        f"created_date <= {end}",
    ]
    if window.after:
        # The server cannot distinguish records with null keys, so those tied with the cursor are fetched again.
        cursor_conditions = [
            f"created_date > {quote_literal(window.after.created_date.isoformat())}",
            "unique_key IS NULL",
        ]
        if window.after.unique_key is not None:
            cursor_conditions.append(
                f"unique_key > {quote_literal(window.after.unique_key)}"
            )
        conditions.append(f"({' OR '.join(cursor_conditions)})")
    return " AND ".join(conditions)


@dataclass(frozen=True)
class LiveFeed:
    """Paginated reader for `url` that uses at most `connections` concurrent connections.

    Pages are fetched in batches of `pages_per_wave`, and each batch's call log is persisted before use.
    Losing an executor therefore repeats only part of one batch, and downstream stages see consistent results.
    """

    spark: SparkSession
    url: str
    token: str | None = field(default=None, repr=False)
    page_size: int = 2_000
    connections: int = 4
    pages_per_wave: int = 200
    first_wait_seconds: float = 5
    timeout_seconds: float = 300
    open_url: Callable[..., Any] = urlopen
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if not 1 <= self.page_size <= MAX_PAGE_SIZE:
            raise ValueError(f"page_size must be from 1 to {MAX_PAGE_SIZE}")

    def fetch(self, where: str | None = None, limit: int | None = None) -> DataFrame:
        """Fetch up to `limit` records (all by default) and return the call log. Raise FeedError if a page fails."""
        scratch_path = allocate_scratch_path(self.spark, "feed-calls")
        read_calls = (
            self.spark.read.schema(FEED_PAGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet
        )
        start_offset = 0
        while limit is None or start_offset < limit:
            end_offset = start_offset + self.pages_per_wave * self.page_size
            end_offset = end_offset if limit is None else min(end_offset, limit)
            connection_ids = self.spark.range(
                self.connections, numPartitions=self.connections
            )
            calls = connection_ids.mapInPandas(
                self._page_reader(where, start_offset, end_offset), FEED_PAGE_SCHEMA
            )
            calls.write.parquet(f"{scratch_path}/{start_offset}")
            batch_summary = summarize_fetches(
                classify_pages(read_calls(f"{scratch_path}/{start_offset}"))
            ).first()
            if batch_summary.outcome == "failed":
                raise FeedError(
                    f"the page at offset {start_offset + batch_summary.records} could not be read"
                )
            if batch_summary.outcome == "complete":
                break
            start_offset += batch_summary.records
        return (
            read_calls(scratch_path)
            if limit != 0
            else self.spark.createDataFrame([], FEED_PAGE_SCHEMA)
        )

    def take(
        self, window: LoadWindow, published_by: datetime, limit: int | None = None
    ) -> DataFrame:
        """Fetch the current versions of the window's oldest `limit` records, using `published_by` as published_at."""
        calls = self.fetch(build_server_filter(window), limit)
        records = extract_fetched_records(calls, classify_pages(calls)).select(
            (F.col("page_offset") + F.col("item_no")).alias("record_id"),
            timestamp_ntz_literal(published_by).alias("published_at"),
            "payload",
        )
        # Deduplicate by key: offsets shift if the feed changes mid-read, so a record can appear on two pages.
        keyed_records = parse_readable_records(records, ["unique_key"])
        keyed_records = keyed_records.withColumn(
            "keyless_id", F.when(F.isnull("unique_key"), F.col("record_id"))
        )
        return get_last_per_key(
            keyed_records, ["unique_key", "keyless_id"], ["record_id"]
        ).select(*RECORD_SCHEMA.names)

    def _page_reader(
        self, where: str | None, start_offset: int, end_offset: int
    ) -> Callable[..., Iterator[pd.DataFrame]]:
        """Build the per-connection task. It captures only plain values, so executors do not need this package."""
        url = self.url
        page_size = self.page_size
        stride = self.page_size * self.connections
        open_url = self.open_url
        timeout = self.timeout_seconds
        sleep = self.sleep
        initial_backoff = self.first_wait_seconds
        query_params = {"$order": SERVER_ORDER, **({"$where": where} if where else {})}
        token = self.token

        def fetch_page(offset: int, size: int) -> tuple[int | None, str | None]:
            request = Request(
                f"{url}?{urlencode({**query_params, '$limit': size, '$offset': offset})}"
            )
            if token:
                request.add_unredirected_header(TOKEN_HEADER, token)
            try:
                with open_url(request, timeout=timeout) as response:
                    return response.status, response.read().decode()
            except HTTPError as error:
                return error.code, None
            except (OSError, HTTPException, UnicodeDecodeError):
                return None, None

        def is_full_page(body: str, size: int) -> bool:
            try:
                page = json.loads(body)
            except ValueError:
                return False
            return isinstance(page, list) and len(page) >= size

        def read_pages(input_batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            connection_id = int(pd.concat(input_batches)["id"].item())
            for offset in range(
                start_offset + connection_id * page_size, end_offset, stride
            ):
                size = min(page_size, end_offset - offset)
                for attempt in range(1, MAX_ATTEMPTS + 1):
                    requested_at = datetime.now()
                    status, body = fetch_page(offset, size)
                    response_id = offset * MAX_ATTEMPTS + attempt
                    yield pd.DataFrame(
                        [
                            (
                                response_id,
                                0,
                                requested_at,
                                offset,
                                size,
                                attempt,
                                status,
                                body,
                            )
                        ]
                    )
                    if status != HTTP_SERVICE_UNAVAILABLE or attempt == MAX_ATTEMPTS:
                        break
                    sleep(initial_backoff * 2 ** (attempt - 1))
                if status != HTTP_OK or not is_full_page(body, size):
                    return

        return read_pages
