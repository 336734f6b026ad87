"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import json
import math
import re

import duckdb

from tests.support.rows import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def database(data_dir):
    """Return an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def query(data_dir, sql):
    return database(data_dir).execute(sql).fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same schema and rows as the query result, and return its rows.

    Locations are compared as JSON, and doubles to nine significant digits.
    """
    connection = database(data_dir)
    expected = connection.sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    rows = df.collect()
    assert_same_rows(rows, expected.fetchall(), df.columns)
    return rows


def assert_same_rows(actual, expected, columns):
    actual, expected = (
        sorted((_normalize_row(row, columns) for row in rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_physical_plan(df, capsys):
    """Return the physical plan without expression IDs. For a collected DataFrame, this is the final plan."""
    df.explain("formatted")
    return re.sub(r"#\d+L?", "", capsys.readouterr().out)


def _normalize_row(row, columns):
    return tuple(
        _normalize_json(value) if name == "location" else value
        for name, value in zip(columns, row)
    )


def _normalize_json(text):
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _row_sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
