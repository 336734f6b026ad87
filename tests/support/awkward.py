"""Synthetic edge-case input tables: ties, boundary values, hot keys, unusual text and deliberately malformed JSON."""

import json
import math
import random
from datetime import date, datetime, timedelta

from civiclake.schema import BOROUGHS, FIELDS
from tests.support.rows import make_request_row

# "～" sorts before the emoji by code point, but after it in UTF-16.
EDGE_CASE_TEXT = [None, "", " ", "～", "\U0001f6a7", "café", "café", 'O\'Hare "x"\\']
STATUSES = (
    ["Open"] * 6 + ["In Progress"] * 4 + ["Closed", "Closed", "open", "Open ", None]
)
BOUNDARY_TIMES = [
    datetime(2023, 1, 1),
    datetime(2023, 1, 29),
    datetime(2024, 1, 2),
    datetime(2024, 2, 29, 12),
    datetime(2024, 7, 1),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 2),
    datetime(2025, 2, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 7, 1, 2),
    datetime(2025, 7, 15),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 12, 31),
    datetime(2026, 1, 1),
    datetime(2026, 1, 1, 2),
]
EXTREME_TIMES = [
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(9999, 1, 1),
]
SMALL_TIME_OFFSETS = [timedelta(0)] * 3 + [
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(seconds=1),
]
LARGE_TIME_OFFSETS = [
    timedelta(hours=hours) for hours in (0, 0, 0, 0, 1, 24, -24, 168, -168, 720, -720)
]
EDGE_CASE_COORDINATES = [
    None,
    None,
    None,
    0.0,
    40.0,
    41.0,
    -73.0,
    -75.0,
    95.0,
    math.nan,
    math.inf,
]
LOCATIONS = [
    None,
    "not mapped",
    {"type": "Point", "coordinates": [-73.9, 40.7]},
    {"coordinates": ["-73.8", "40.6"], "latitude": 1, "longitude": 2},
    {"coordinates": [1, 2, 3], "latitude": "40.5", "longitude": "-7.4e1"},
    {"coordinates": "[1, 2]"},
    {"coordinates": [None, 2]},
    {"latitude": "NaN", "longitude": "-73.9"},
    {"latitude": 40.1},
    [-73.7, 40.8],
    [[1, 2], [3, 4]],
    [True, 1],
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    '"{}"',
    '[{"unique_key": "1"}]',
    "{'status': 'Open'}",
]
INVALID_JSON_OBJECTS += ["{} x", "{}{}"]
INVALID_JSON_ARRAYS = ["", "{}", "null", "[] x", "[][]", "<p>busy</p>"]
INVALID_TIMESTAMPS = [
    "",
    "2025-02-30T10:00:00",
    *(f"2025-06-01{time}" for time in ("", " 10:00:00", "T10:00:00Z", "T24:00:00")),
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    return {
        "requests": _generate_requests(rng),
        "feed_records": _generate_feed_records(rng),
        "feed_pages": _generate_feed_pages(rng),
        "archive_files": _generate_archive_files(rng),
        "load_events": _generate_load_events(),
        "dashboard_filters": _generate_dashboard_filters(rng),
    }


def _generate_timestamp(rng):
    if rng.random() < 0.01:
        return rng.choice(EXTREME_TIMES)
    if rng.random() < 0.7:
        return (
            rng.choice(BOUNDARY_TIMES)
            + rng.choice(LARGE_TIME_OFFSETS)
            + rng.choice(SMALL_TIME_OFFSETS)
        )
    return rng.choice(BOUNDARY_TIMES) + timedelta(minutes=rng.randrange(-3000, 3000))


def _generate_request(rng):
    def sample_text(*common_values):
        return rng.choice(common_values if rng.random() < 0.8 else EDGE_CASE_TEXT)

    def sample_coordinate(center):
        if rng.random() < 0.1:
            return rng.choice(EDGE_CASE_COORDINATES)
        return round(
            center
            + rng.choice([0, 0, rng.uniform(-0.002, 0.002), rng.uniform(-0.01, 0.01)]),
            6,
        )

    created_date = _generate_timestamp(rng)
    location = rng.choice(LOCATIONS)
    return make_request_row(
        sample_text("hot", str(rng.randrange(2000)), str(rng.randrange(2000))),
        created_date,
        closed_date=rng.choice(
            [
                None,
                created_date
                + rng.choice(LARGE_TIME_OFFSETS)
                + rng.choice(SMALL_TIME_OFFSETS),
                _generate_timestamp(rng),
            ]
        ),
        resolution_action_updated_date=rng.choice(
            [None, None, BOUNDARY_TIMES[-1], created_date]
        ),
        agency=sample_text("A", "B", "C"),
        agency_name=sample_text(*(f"Office {letter}" for letter in "ABCDEFGHIJ")),
        complaint_type=sample_text(
            "Noise", "Noise", "noise", f"Type {rng.randrange(14)}"
        ),
        descriptor=sample_text("Loud", "In a park"),
        incident_zip=sample_text("10001", " 10001", f"00{rng.randrange(100, 116)}"),
        incident_address=sample_text(
            "1 MAIN ST",
            "1  main st\t",
            "\n1 MAIN\r\nST",
            "ß ST",
            f"{rng.randrange(60)} ELM",
        ),
        bbl=rng.choice([None] * 12 + ["", str(rng.randrange(60))]),
        status=rng.choice(STATUSES),
        borough=sample_text(*BOROUGHS[:4], "Unspecified"),
        resolution_description=sample_text(
            "Office A fixed it.", "No access.\nWill return.", "12 34"
        ),
        latitude=sample_coordinate(40.7),
        longitude=sample_coordinate(-73.9),
        location=(
            json.dumps(location) if isinstance(location, (dict, list)) else location
        ),
    )


def _generate_requests(rng):
    rows = [_generate_request(rng) for _ in range(1500)]
    wrong_partition_rows = [
        {**row, "year": year} for row, year in zip(rows, ["2025", "2024", "later"] * 3)
    ]
    hot_key_row = {
        **rows[0],
        **make_request_row(
            "flood", "2025-02-03T04:05:06", latitude=40.7, longitude=-73.9
        ),
    }
    rows += rng.choices(rows, k=100) + wrong_partition_rows + [hot_key_row] * 800
    rng.shuffle(rows)
    return rows


def _generate_record(rng):
    row = _generate_request(rng)
    record = {
        name: row.get(name)
        for name in FIELDS
        if row.get(name) is not None or rng.random() < 0.2
    }
    for name, value in record.items():
        if isinstance(value, datetime):
            nanosecond_timestamp = value.isoformat(timespec="microseconds") + "999"
            record[name] = rng.choice(
                [value.isoformat()] * 12
                + [nanosecond_timestamp, rng.choice(INVALID_TIMESTAMPS)]
            )
        elif isinstance(value, float):
            record[name] = rng.choice(
                [str(value)] * 6 + [value if math.isfinite(value) else "", "40,7", "1f"]
            )
    extra_fields = [
        {},
        {},
        {"Status": "Closed"},
        {"extra": {"status": "Closed"}},
        {"": 1},
        {"bbl": 12},
    ]
    return {**record, "location": rng.choice(LOCATIONS), **rng.choice(extra_fields)}


def _to_random_json(rng, value):
    return json.dumps(
        value, indent=rng.choice([None, None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _generate_feed_records(rng):
    payloads = [_to_random_json(rng, _generate_record(rng)) for _ in range(900)]
    payloads += (
        [payload[: rng.randrange(len(payload))] for payload in payloads[:20]]
        + INVALID_JSON_OBJECTS
        + ["{}"]
    )
    payloads += rng.choices(payloads, k=100)
    record_without_key = {
        "created_date": "2025-08-01T00:00:00",
        "status": "Open",
        "borough": "BRONX",
    }
    payloads += [
        json.dumps({**record_without_key, "location": [-73.9, 40.7]}, indent=i % 2)
        for i in range(300)
    ]
    record_ids = rng.sample(range(-100, 10_000), len(payloads))
    return [
        {
            "record_id": record_id,
            "published_at": _generate_timestamp(rng),
            "payload": payload,
        }
        for record_id, payload in zip(record_ids, payloads)
    ]


def _generate_json_array(rng, length):
    if rng.random() < 0.05:
        return rng.choice(INVALID_JSON_ARRAYS)
    non_object_values = [
        None,
        5,
        "text",
        '{"unique_key": "in a string"}',
        [{"unique_key": "nested"}],
    ]
    text = _to_random_json(
        rng,
        [
            (
                _generate_record(rng)
                if rng.random() < 0.9
                else rng.choice(non_object_values)
            )
            for _ in range(length)
        ],
    )
    return text[:-1] if rng.random() < 0.05 else text


def _generate_feed_pages(rng):
    responses = [
        {
            "fetch_id": fetch_id,
            "requested_at": datetime(2025, 5, 1, rng.randrange(2)),
            "page_offset": 3 * page,
            "page_limit": 3,
            "attempt": rng.choice([1, 1, 1, 2, 3, 4]),
            "http_status": rng.choice([200] * 16 + [503, 503, 503, 500, None]),
            "body": (
                _generate_json_array(rng, rng.choice([3] * 6 + [4, 2, 0]))
                if rng.random() < 0.98
                else None
            ),
        }
        for fetch_id in range(60)
        for page in range(rng.randint(1, 4))
        for _ in range(rng.randint(1, 3))
    ]
    rng.shuffle(responses)
    return [
        {"response_id": response_id, **response}
        for response_id, response in enumerate(responses)
    ]


def _generate_archive_files(rng):
    bodies = [_generate_json_array(rng, rng.randrange(9)) for _ in range(80)]
    indexed_bodies = enumerate(bodies + bodies[:10] + INVALID_JSON_ARRAYS)
    return [
        {"file_id": file_id, "run_date": _generate_timestamp(rng).date(), "body": body}
        for file_id, body in indexed_bodies
    ]


def _generate_load_events():
    events = [
        (4, "2025-02-01T00:00:00", '{"max_records": "many"}'),
        (3, "2025-03-09T02:30:00", '{"max_records": 5, "note": "first"}'),
        (1, "2025-11-02T01:30:00", '{"test_end_date": "2025-07-15"}'),
        (2, "2025-11-02T01:30:00", '{"test_end_date": "2025-01-01"}'),
        (5, "2025-12-01T00:00:00", None),
    ]
    return [
        {
            "event_id": event_id,
            "fired_at": datetime.fromisoformat(fired_at),
            "event_json": event_json,
        }
        for event_id, fired_at, event_json in events
    ]


def _generate_dashboard_filters(rng):
    def sample_filter_values(options):
        return rng.choice(
            [
                None,
                [],
                [None],
                *(rng.choices([*options, None], k=k) for k in (1, 3, 3, 5, 5)),
            ]
        )

    dates = [
        None,
        date(1, 1, 1),
        date(9999, 12, 31),
        *(boundary.date() for boundary in BOUNDARY_TIMES),
    ]
    return [
        {
            "filter_id": filter_id,
            "boroughs": sample_filter_values([*BOROUGHS, "", "Bronx"]),
            "statuses": sample_filter_values(["Open", "In Progress", "Closed"]),
            "start_date": rng.choice(dates),
            "end_date": rng.choice(dates),
            "zip_code": rng.choice(
                [None, "", " ", "10001", "10001", " 10001", "00101", "10001' OR '1'='1"]
            ),
        }
        for filter_id in range(120)
    ]
