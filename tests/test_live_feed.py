"""Tests for the HTTP client against a mock endpoint. The URL and token are dummy values."""

import io
import json
from collections import Counter
from datetime import datetime
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest

from civiclake.loads.loader import Loader
from civiclake.loads.options import LoadOptions
from civiclake.sources.live_feed import LiveFeed, build_server_filter
from civiclake.sources.paged_feed import FeedError, read_fetches
from civiclake.sources.window import Cursor, LoadWindow
from tests.support.rows import create_df, make_payload, values

NOW = datetime(2025, 7, 1, 2)
WINDOW = LoadWindow.lookback(365, NOW)
TOKEN = "made-up-token"


@pytest.fixture
def endpoint(spark, tmp_path):
    """Return a factory for a LiveFeed whose mock endpoint serves `payloads`.

    `failures` maps a page offset to the responses sent before the valid page:
    an HTTP error status, a raw body, or None for a connection error.
    """
    call_log_path = str(tmp_path / "diary")

    def log_call(**entry):
        with open(call_log_path, "a") as file:
            file.write(json.dumps(entry) + "\n")

    def make_feed(payloads, failures=None, **settings):
        attempts_by_offset = Counter()

        def open_url(request, timeout):
            query = dict(parse_qsl(urlsplit(request.full_url).query))
            offset = int(query["$offset"])
            limit = int(query["$limit"])
            log_call(
                offset=offset,
                limit=limit,
                where=query.get("$where"),
                token=request.get_header("X-app-token"),
            )
            responses = [
                *(failures or {}).get(offset, []),
                f"[{','.join(payloads[offset : offset + limit])}]",
            ]
            response = responses[attempts_by_offset[offset]]
            attempts_by_offset[offset] += 1
            if response is None:
                raise URLError("no answer")
            if isinstance(response, int):
                raise HTTPError(request.full_url, response, "refused", {}, None)
            return addinfourl(io.BytesIO(response.encode()), {}, request.full_url, 200)

        settings = {
            "page_size": 10,
            "connections": 1,
            "sleep": lambda seconds: log_call(waited=seconds),
            **settings,
        }
        return LiveFeed(
            spark,
            "https://feed.invalid/requests.json",
            TOKEN,
            open_url=open_url,
            **settings,
        )

    def read_logged_values(field):
        with open(call_log_path) as file:
            return [entry[field] for entry in map(json.loads, file) if field in entry]

    make_feed.noted = read_logged_values
    return make_feed


def make_payloads(count):
    return [make_payload(f"{i:03d}") for i in range(count)]


def keys(records_df):
    return [
        json.loads(payload)["unique_key"]
        for _, payload in values(records_df, "record_id", "payload")
    ]


@pytest.mark.parametrize("count", [0, 57, 80])
def test_concurrent_pagination_fetches_each_page_once(endpoint, count):
    feed = endpoint(make_payloads(count), connections=3, pages_per_wave=4)
    records_df = feed.take(WINDOW, NOW)
    assert keys(records_df) == keys(records_df) == [f"{i:03d}" for i in range(count)]
    assert set(Counter(endpoint.noted("offset")).values()) == {1}
    assert (set(endpoint.noted("token")), set(endpoint.noted("where"))) == (
        {TOKEN},
        {build_server_filter(WINDOW)},
    )
    assert TOKEN not in repr(feed)


def test_last_page_size_respects_record_limit(endpoint):
    assert len(keys(endpoint(make_payloads(99)).take(WINDOW, NOW, limit=25))) == 25
    assert endpoint.noted("limit") == [10, 10, 5]
    assert keys(endpoint(make_payloads(99)).take(WINDOW, NOW, limit=0)) == []


def test_retries_http_503_with_backoff(endpoint):
    responses_df = endpoint(make_payloads(12), {10: [503, 503]}).fetch()
    expected_attempts = [(0, 1, 200), (10, 1, 503), (10, 2, 503), (10, 3, 200)]
    assert (
        values(responses_df, "page_offset", "attempt", "http_status")
        == expected_attempts
    )
    assert endpoint.noted("waited") == [5, 10]


@pytest.mark.parametrize(
    "trouble", [[503, 503, 503], [429], [None], ['[{"unique_key": "cut off'], ["{}"]]
)
def test_failed_page_aborts_load_without_advancing_cursor(endpoint, lake, trouble):
    with pytest.raises(FeedError, match="offset 10"):
        Loader(endpoint(make_payloads(30), {10: trouble}), lake).run(NOW)
    assert endpoint.noted("offset") == [0] + [10] * len(trouble)
    assert (lake.runs.cursor(), lake.table.read().count()) == (None, 0)


def test_deduplicates_records_across_pages(endpoint, lake):
    payloads = [
        *make_payloads(10),
        make_payloads(10)[-1],
        make_payload(None, descriptor="a"),
        make_payload(None, descriptor="b"),
    ]
    assert Loader(endpoint(payloads), lake).run(NOW).records == 12
    assert lake.table.read().count() == 12


def test_catch_up_raises_if_cursor_cannot_advance(endpoint, lake):
    with pytest.raises(RuntimeError, match="cap is too small"):
        Loader(endpoint([make_payload(None)] * 3), lake).catch_up(
            NOW, LoadOptions(max_records=2)
        )


def test_builds_server_filter_from_load_window():
    window = LoadWindow.from_next_record(Cursor(datetime(2025, 6, 1), "o'x", 4), NOW)
    assert build_server_filter(window) == (
        "status IN ('Open', 'In Progress') AND created_date >= '2025-06-01T00:00:00' "
        "AND created_date <= '2025-07-01T02:00:00' "
        "AND (created_date > '2025-06-01T00:00:00' OR unique_key IS NULL OR unique_key > 'o''x')"
    )


def test_read_fetches_logs_failed_fetches(spark, caplog):
    base_response = {
        "requested_at": NOW,
        "page_offset": 0,
        "page_limit": 5,
        "attempt": 1,
        "body": "[]",
    }
    responses = [
        {**base_response, "response_id": n, "fetch_id": n, "http_status": status}
        for n, status in enumerate([200, 500])
    ]
    assert (
        read_fetches(create_df(spark, "feed_pages", responses), ["status"]).count() == 0
    )
    assert "1 fetches failed and give no records; the first is fetch 1" in caplog.text
