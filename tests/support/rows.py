"""Helpers for building small test tables."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from civiclake.schema import RECORD_SCHEMA, REQUEST_SCHEMA

_TIME = pa.timestamp("us")
_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_DATE = pa.date32()
SCHEMAS = {
    "requests": to_arrow_schema(REQUEST_SCHEMA),
    "feed_records": to_arrow_schema(RECORD_SCHEMA),
    "feed_pages": pa.schema(
        {
            "response_id": _LONG,
            "fetch_id": _LONG,
            "requested_at": _TIME,
            "page_offset": _LONG,
        }
        | {"page_limit": _INT, "attempt": _INT, "http_status": _INT, "body": _TEXT}
    ),
    "archive_files": pa.schema({"file_id": _LONG, "run_date": _DATE, "body": _TEXT}),
    "load_events": pa.schema(
        {"event_id": _LONG, "fired_at": _TIME, "event_json": _TEXT}
    ),
    "dashboard_filters": pa.schema(
        {"filter_id": _LONG, "boroughs": pa.list_(_TEXT), "statuses": pa.list_(_TEXT)}
        | {"start_date": _DATE, "end_date": _DATE, "zip_code": _TEXT}
    ),
}


def to_datetime(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_request_row(key="1", created="2025-06-01", **overrides):
    """Build a request table row with default values and optional column overrides."""
    created = to_datetime(created)
    defaults = {"status": "Open", "borough": "QUEENS", "complaint_type": "Noise"}
    partition_values = {"year": f"{created.year:04d}", "month": f"{created.month:02d}"}
    return {
        "unique_key": key,
        "created_date": created,
        **defaults,
        **partition_values,
        **overrides,
    }


def make_payload(key="1", created="2025-06-01", **fields):
    """Build the JSON payload for one version of a request."""
    created = created and to_datetime(created).isoformat()
    return json.dumps(
        {"unique_key": key, "created_date": created, "status": "Open", **fields}
    )


def make_feed_records(payloads, published_at="2025-01-01", first_id=1):
    """Build feed records with sequential IDs and the same publication timestamp."""
    indexed_payloads = enumerate(payloads, first_id)
    return [
        {
            "record_id": record_id,
            "published_at": to_datetime(published_at),
            "payload": payload,
        }
        for record_id, payload in indexed_payloads
    ]


def create_df(spark, table, rows):
    schema = from_arrow_schema(SCHEMAS[table], prefer_timestamp_ntz=True)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), SCHEMAS[table]), schema
    )


def write_parquet(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table]), path)


def write_tables(data_dir, **rows):
    """Write all input tables to `data_dir` and return its path. Unspecified tables are empty."""
    for table in SCHEMAS:
        write_parquet(Path(data_dir) / f"{table}.parquet", table, rows.get(table, []))
    return str(data_dir)


def values(df, *columns):
    """Collect the given columns as tuples (scalars for a single column), sorted with nulls last."""
    rows = sorted(
        df.select(*columns).collect(),
        key=lambda row: [(value is None, value) for value in row],
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
