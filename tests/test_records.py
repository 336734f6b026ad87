"""Test payload parsing. The malformed payloads are synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from civiclake.functions.clock import micros_between, next_run_date
from civiclake.functions.numbers import ceil_div, floor_div
from civiclake.functions.parsing import parse_number, parse_timestamp
from civiclake.functions.strict_json import array_objects, parse_object
from civiclake.schema import REQUEST_SCHEMA
from civiclake.sources.json_files import read_array_files, read_json_lines
from civiclake.sources.records import conform_schema, normalize, union_batches
from tests.support.rows import (
    create_df,
    make_payload,
    make_feed_records,
    make_request_row,
    values,
)


def evaluate_expression(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", expression(F.col("text"))).collect())


def test_parse_object_accepts_only_well_formed_json_objects(spark):
    valid = [
        "{}",
        ' {"a": 1}\n',
        '{"a": 1, "a": 2}',
        '{"b": {"c": [1]}}',
        '{"damage": "x"}',
    ]
    invalid = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        '"{}"',
        "{",
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": 01}',
        '{"b": "tab\there"}',
        '{"b": "\\q"}',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}]}",
        '{"b": [1,}',
    ]
    invalid += ['{}],"b":[1', '{},null],"b":[1', "{},{}]}"]
    result = evaluate_expression(
        spark, lambda text: parse_object(text, ["a"]).isNotNull(), valid + invalid
    )
    assert result == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_array_objects_returns_null_for_non_objects_and_invalid_arrays(spark):
    expected = {
        "[]": [],
        '[\n {"a": 1},\n null, 2, "x", [{}]]': ['{"a":1}', None, None, None, None],
        '["{}", {"a": "{"}, "\\u007b}"]': [None, '{"a":"{"}', None],
        '[{"a": 1}, {"a"': None,
        '[{"a": 1},]': None,
        '{"a": 1}': None,
        "[] []": None,
    }
    assert evaluate_expression(spark, array_objects, expected) == expected


def test_parse_timestamp_accepts_only_valid_timestamps_in_feed_format(spark):
    valid = {
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09T02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500000),
        "2025-01-01T00:00:00.9999999999": datetime(2025, 1, 1, 0, 0, 0, 999999),
    }
    invalid = [
        "",
        "2025-02-29T00:00:00",
        "2025-01-01",
        "2025-01-01 00:00:00",
        "2025-01-01T00:00",
        "2025-1-1T00:00:00",
    ]
    invalid += [
        "2025-01-01T00:00:00Z",
        "2025-01-01T00:00:00.",
        "2025-01-01T00:00:00\n",
        "0000-01-01T00:00:00",
    ]
    assert evaluate_expression(
        spark, parse_timestamp, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"40.7": 40.7, "-73": -73.0, "+.5": 0.5, "4.07E1": 40.7}
    invalid = [
        "",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "40,7",
        "73.9 W",
        "1f",
        "0x1p3",
        ".",
    ]
    assert evaluate_expression(
        spark, parse_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_normalize_preserves_strings_and_undated_records(spark):
    fields = {
        "incident_zip": "00083",
        "city": "",
        "Status": "Open",
        "location": "unknown",
        "latitude": 40,
        "extra": 1,
    }
    rows = normalize(
        create_df(
            spark, "feed_records", make_feed_records([json.dumps(fields), "not json"])
        )
    ).collect()
    non_null_fields = [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in rows
    ]
    expected_fields = {
        "incident_zip": "00083",
        "city": "",
        "location": "unknown",
        "latitude": 40.0,
    }
    assert non_null_fields == [
        {"record_id": 1, "published_at": datetime(2025, 1, 1), **expected_fields}
    ]


def test_union_batches_conforms_mismatched_schemas(spark):
    inferred_df = spark.createDataFrame(
        [(7, "2025-02-01T00:00:00.000", "n/a", ("Point", [1.0, 2.0]), "x")],
        "unique_key long, created_date string, latitude string, "
        "location struct<type string, at array<double>>, extra string",
    )
    typed_df = create_df(
        spark,
        "requests",
        [
            make_request_row(
                "8", "2025-03-09T02:30:00", latitude=40.5, longitude=float("nan")
            )
        ],
    )
    union_df = union_batches(inferred_df, typed_df.drop("status"))
    assert union_df.dtypes == create_df(spark, "requests", []).dtypes
    assert values(
        union_df,
        "unique_key",
        "created_date",
        "month",
        "latitude",
        "longitude",
        "location",
        "status",
    ) == [
        (
            "7",
            datetime(2025, 2, 1),
            "02",
            None,
            None,
            '{"type":"Point","at":[1.0,2.0]}',
            None,
        ),
        ("8", datetime(2025, 3, 9, 2, 30), "03", 40.5, None, None, None),
    ]
    assert conform_schema(spark.range(1)).columns == REQUEST_SCHEMA.names


def test_read_json_lines_returns_typed_rows(spark, tmp_path):
    (tmp_path / "day.jsonl").write_text(
        f"{make_payload('a', latitude='40.5')}\n{{cut\n{make_payload('b', None)}\n"
    )
    df = read_json_lines(spark, str(tmp_path))
    assert values(df, "unique_key", "latitude", "month") == [
        ("a", 40.5, "06"),
        ("b", None, None),
    ]


def test_read_array_files_returns_full_body_and_run_date(spark, tmp_path):
    for name in ("2025/02/21/data.json", "notes/data.json", "2025/02/21/readme.txt"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("[\n{}\n]")
    result = values(read_array_files(spark, str(tmp_path)), "run_date", "body")
    assert result == [(date(2025, 2, 21), "[\n{}\n]"), (None, "[\n{}\n]")]


@pytest.mark.parametrize(
    ("time", "day"),
    [
        ("00:00:00", 9),
        ("02:00:00", 9),
        ("02:00:00.000001", 10),
        ("23:59:59.999999", 10),
    ],
)
def test_next_run_date_is_first_run_at_or_after_publish_time(spark, time, day):
    records_df = create_df(
        spark, "feed_records", make_feed_records([""], f"2025-03-09T{time}")
    )
    assert records_df.select(next_run_date("published_at")).first()[0] == date(
        2025, 3, day
    )


def test_durations_ignore_daylight_saving(spark):
    row = make_request_row(
        created="2025-03-09T02:30:00", closed_date=datetime(2025, 3, 9, 3, 30, 0, 1)
    )
    duration = micros_between(F.col("created_date"), F.col("closed_date"))
    assert (
        create_df(spark, "requests", [row]).select(duration).first()[0] == 3_600_000_001
    )


def test_integer_division_is_exact(spark):
    numbers = [-7, -6, 0, 7, 2**60 + 1]
    df = spark.createDataFrame([(number,) for number in numbers], "n long")
    result = df.select(floor_div(F.col("n"), 3), ceil_div(F.col("n"), 3)).collect()
    assert [tuple(row) for row in result] == [
        (number // 3, -(-number // 3)) for number in numbers
    ]
