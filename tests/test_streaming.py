"""Tests for streaming jobs across micro-batches, restarts and failures."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from civiclake.streaming.feed_jobs import CurrentStatus, DailyStatusCounts, Ingest
from civiclake.streaming.replay import replay
from civiclake.streaming.request_jobs import RepeatAddressAlerts, ZipWeeklyWindows
from tests.support.rows import (
    to_datetime,
    create_df,
    make_payload,
    make_feed_records,
    make_request_row,
    values,
    write_parquet,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes one input file per list of rows, then runs the job until all are processed."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job(job, table, *batches, checkpoint="checkpoint"):
        for rows in batches:
            write_parquet(
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet", table, rows
            )
        query = job.start(
            str(input_dir),
            str(tmp_path / checkpoint),
            files_per_batch=1,
            state_partitions=2,
        )
        query.awaitTermination()
        return query

    return run_job


def inject_failure_after_write(job, monkeypatch):
    original_store = job.store

    def store_and_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise OSError("made up for the test")

    monkeypatch.setattr(job, "store", store_and_fail)
    return job


def test_replayed_batch_does_not_duplicate_requests(lake, deliver, monkeypatch):
    with pytest.raises(StreamingQueryException):
        failing_job = inject_failure_after_write(Ingest(lake), monkeypatch)
        deliver(
            failing_job,
            "feed_records",
            make_feed_records([make_payload(), make_payload(None)]),
        )
    assert lake.table.read().count() == 2
    payloads = [
        make_payload(status="In Progress"),
        make_payload(None),
        make_payload("2"),
        make_payload("old", "1999-01-01"),
    ]
    later_records = make_feed_records(payloads, first_id=3)
    deliver(Ingest(lake), "feed_records", later_records)
    expected = [("1", "Open"), ("2", "Open"), ("old", "Open"), (None, "Open")]
    assert values(lake.table.read(), "unique_key", "status") == expected


def test_replayed_batch_is_counted_once_and_retained_in_deduplication_state(
    spark, tmp_path, deliver, monkeypatch
):
    def make_job():
        return DailyStatusCounts(spark, str(tmp_path / "counts"))

    deliver(
        make_job(),
        "feed_records",
        make_feed_records([make_payload("a"), make_payload("a")]),
    )
    with pytest.raises(StreamingQueryException):
        deliver(
            inject_failure_after_write(make_job(), monkeypatch),
            "feed_records",
            make_feed_records([make_payload("b")]),
        )
    deliver(
        make_job(),
        "feed_records",
        make_feed_records(
            [
                make_payload("a"),
                make_payload("b"),
                make_payload("c"),
                make_payload("a", status=None),
            ]
        ),
    )
    assert values(make_job().table.read(), "status", "count") == [
        ("Open", 3),
        (None, 1),
    ]

    with pytest.raises(StreamingQueryException, match="checkpoint is only at 0"):
        deliver(make_job(), "feed_records", checkpoint="another")


def test_late_arriving_older_version_is_ignored(spark, tmp_path, deliver):
    job = CurrentStatus(spark, str(tmp_path / "current"))
    newer_records = make_feed_records(
        [make_payload(created=None, status="Closed")], "2025-06-02"
    )
    query = deliver(
        job,
        "feed_records",
        newer_records,
        make_feed_records(
            [make_payload(agency_name="Parks")], "2025-06-01", first_id=2
        ),
    )
    assert len(query.recentProgress) == 2
    assert values(
        job.table.read(), "record_id", "status", "agency_name", "created_date"
    ) == [(1, "Closed", None, None)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_alert_is_raised_on_fourth_complaint_and_updated_by_late_data(
    spark, tmp_path, deliver
):
    job = RepeatAddressAlerts(spark, str(tmp_path / "alerts"))

    def ingest_and_get_alerts(*days):
        rows = [
            make_request_row(
                created=f"2025-06-{day:02d}", incident_address="", complaint_type=None
            )
            for day in days
        ]
        deliver(job, "requests", rows)
        return values(job.alerts(), *job.alerts().columns[2:])

    assert ingest_and_get_alerts(10, 11, 11) == []
    assert ingest_and_get_alerts(20) == [
        (4, to_datetime("2025-06-20"), to_datetime("2025-06-20"), 1, 1)
    ]
    assert ingest_and_get_alerts(1) == [
        (5, to_datetime("2025-06-11"), to_datetime("2025-06-20"), 1, 2)
    ]


def test_late_row_is_counted_after_future_dated_row(spark, tmp_path, deliver):
    job = ZipWeeklyWindows(spark, str(tmp_path / "weeks"))
    for created in ("2030-01-01", "1969-12-31T23:59:59"):
        deliver(
            job, "requests", [make_request_row(created=created, incident_zip="00083")]
        )
    late_windows = values(job.table.read(), "window_start", "window_end", "count")[:-7]
    assert late_windows == [
        (date(1969, 12, 25 + n), date(1970, 1, 1 + n), 1) for n in range(7)
    ]


def test_replay_preserves_row_order_across_batches(spark, lake, tmp_path, monkeypatch):
    job, batches = Ingest(lake), []
    monkeypatch.setattr(
        job,
        "store",
        lambda batch_df, batch_id: batches.append(values(batch_df, "record_id")),
    )
    records_df = create_df(
        spark, "feed_records", reversed(make_feed_records([make_payload()] * 50))
    )
    replay(records_df.orderBy("record_id"), job, str(tmp_path), min_batches=4)
    assert len(batches) == 4
    assert [record_id for batch in batches for record_id in batch] == list(range(1, 51))
