"""Derive fetch outcomes and records from the HTTP call log of the offset-paginated feed.

Each page gets up to three attempts and is retried only on HTTP 503. The first non-503 response is
used, and is valid if it has status 200 and a well-formed JSON array. Pages are processed in ascending
offset order until one is invalid, which fails the fetch, or has fewer elements than its limit, which
completes it. A page fetched more than once is deduplicated.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.strict_json import array_objects, parse_array, parse_object
from civiclake.operators.joins import salted_join
from civiclake.sources.records import explode_array_payloads
from civiclake.storage.scratch import materialize

log = logging.getLogger(__name__)

HTTP_OK = 200
HTTP_SERVICE_UNAVAILABLE = 503
MAX_ATTEMPTS = 3


class FeedError(RuntimeError):
    """Raised when the feed cannot be read to completion."""


def classify_pages(calls: DataFrame) -> DataFrame:
    """Return one row per page with its call counts, selected response, `was_read` flag and fetch outcome.

    Response bodies are reduced to element counts before any shuffle.
    """
    element_count = F.when(
        F.col("http_status") == HTTP_OK, F.array_size(parse_array(F.col("body")))
    )
    return _classify_parsed_calls(calls.withColumn("elements", element_count))


def _classify_parsed_calls(calls: DataFrame) -> DataFrame:
    """Implement `classify_pages` for calls that already have an `elements` count (null for invalid responses)."""
    is_unavailable = F.col("http_status").eqNullSafe(HTTP_SERVICE_UNAVAILABLE)
    is_candidate = (F.col("attempt") <= MAX_ATTEMPTS) & ~is_unavailable
    candidate_response = F.when(
        is_candidate, F.struct("requested_at", "response_id", "page_limit", "elements")
    )
    pages = materialize(
        calls.select(
            "fetch_id",
            "page_offset",
            is_unavailable.alias("busy"),
            candidate_response.alias("answer"),
        )
        .groupBy("fetch_id", "page_offset")
        .agg(
            F.count("*").alias("calls"),
            F.count_if("busy").alias("busy_calls"),
            F.min("answer").alias("answer"),
        )
        .select("fetch_id", "page_offset", "calls", "busy_calls", "answer.*"),
        "pages",
    )

    is_valid = F.col("elements").isNotNull()
    stop_offsets = pages.groupBy("fetch_id").agg(
        F.min(F.when(~is_valid, F.col("page_offset"))).alias("first_bad"),
        F.min(
            F.when(
                ~is_valid | (F.col("elements") < F.col("page_limit")),
                F.col("page_offset"),
            )
        ).alias("stop"),
    )
    outcome = (
        F.when(F.col("stop").isNull(), "unfinished")
        .when(F.col("stop") == F.col("first_bad"), "failed")
        .otherwise("complete")
    )
    was_read = is_valid & (
        F.col("stop").isNull() | (F.col("page_offset") <= F.col("stop"))
    )
    joined = salted_join(pages, stop_offsets, ["fetch_id"], spread="page_offset")
    return joined.withColumns({"outcome": outcome, "was_read": was_read}).drop(
        "first_bad", "stop"
    )


def summarize_fetches(pages: DataFrame) -> DataFrame:
    """Aggregate classified `pages` per fetch: outcome, pages and elements read, and call counts."""
    return pages.groupBy("fetch_id", "outcome").agg(
        F.count_if("was_read").alias("pages"),
        F.sum(F.when(F.col("was_read"), F.col("elements")).otherwise(0)).alias(
            "records"
        ),
        F.sum("calls").alias("calls"),
        F.sum("busy_calls").alias("busy_calls"),
    )


def extract_fetched_records(calls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per JSON object in the pages that were read. Failed fetches yield no rows."""
    return explode_array_payloads(
        _filter_accepted_responses(calls, pages).select(
            "fetch_id", "page_offset", "body"
        )
    )


def read_fetches(calls: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the records of all fetches, with `fields` as raw strings. Log a warning if any fetch failed.

    Failed and empty fetches both yield no rows; use `summarize_fetches` to distinguish them.
    Response bodies are read once and never shuffled: only the requested fields are kept for page classification.
    """

    def extract_fields(payload: Column) -> Column:
        return F.when(
            payload.isNotNull(), F.struct(parse_object(payload, fields).alias("record"))
        )

    items = F.when(
        F.col("http_status") == HTTP_OK,
        F.transform(array_objects(F.col("body")), extract_fields),
    )
    parsed_calls = materialize(
        calls.withColumn("items", items).drop("body"), "parsed-calls"
    )
    pages = _classify_parsed_calls(
        parsed_calls.withColumn("elements", F.array_size("items"))
    )
    failed_fetch_pages = pages.where(F.col("outcome") == "failed")
    failed_count, first_failed_id = failed_fetch_pages.agg(
        F.count_distinct("fetch_id"), F.min("fetch_id")
    ).first()
    if failed_count:
        log.warning(
            "%d fetches failed and give no records; the first is fetch %d",
            failed_count,
            first_failed_id,
        )
    exploded = _filter_accepted_responses(parsed_calls, pages).select(
        "fetch_id", "page_offset", F.posexplode("items").alias("item_no", "item")
    )
    records = exploded.where(F.col("item").isNotNull())
    return records.select(
        "fetch_id",
        "page_offset",
        "item_no",
        *(f"item.record.{name}" for name in fields),
    )


def _filter_accepted_responses(calls: DataFrame, pages: DataFrame) -> DataFrame:
    accepted_ids = pages.where(
        F.col("was_read") & (F.col("outcome") != "failed")
    ).select("response_id")
    return calls.join(accepted_ids, "response_id", "left_semi")
