"""Tests for loads across runs: load windows, record limits, cursors and failure recovery."""

import json
import logging
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from civiclake.loads import merge
from civiclake.loads.columns import backfill_columns
from civiclake.loads.lake import Lake
from civiclake.loads.loader import Loader
from civiclake.loads.options import InvalidOptions, LoadOptions
from civiclake.loads.rebuild import (
    RebuildReport,
    count_differences,
    rebuild_from_array_files,
    replay_archive,
)
from civiclake.loads.retention import expire_array_files
from civiclake.loads.summary import DailySummary
from civiclake.loads.validated import load_with_validation
from civiclake.operators import joins, key_filter
from civiclake.plans import sql_parts
from civiclake.plans.loads import scheduled_load_runs
from civiclake.plans.settings import generate_scratch_database_name, create_scratch_lake
from civiclake.schema import COLUMNS
from civiclake.sources import published_feed
from civiclake.sources.published_feed import PublishedFeed
from civiclake.sources.window import Cursor, LoadWindow
from civiclake.storage.request_table import Month, write_partitioned
from tests.support.compare import database, get_physical_plan
from tests.support.rows import (
    to_datetime,
    create_df,
    make_payload,
    make_feed_records,
    make_request_row,
    values,
)

NOW = datetime(2025, 7, 1, 2)


def make_feed(spark, *batches):
    return PublishedFeed(
        create_df(
            spark, "feed_records", [record for batch in batches for record in batch]
        )
    )


def reopen_lake(lake):
    return Lake(lake.spark, lake.root, lake.table.database)


def read_data_files(directory):
    return {path: path.read_bytes() for path in Path(directory).rglob("*.parquet")}


def fail(*arguments):
    raise OSError("made up for the test")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(merge, "BROADCAST_KEY_BYTES", 0)
        monkeypatch.setattr(published_feed, "BROADCAST_WINDOW_BYTES", 0)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)


def test_initial_incremental_and_empty_daily_runs(spark, lake):
    initial_payloads = [
        make_payload("edge", "2024-02-22"),
        make_payload("too old", "2024-02-21T23:59:59"),
        make_payload("a", "2025-02-20"),
    ]
    ignored_payloads = [
        make_payload("closed", "2025-02-20", status="Closed"),
        make_payload("future", "2025-09-01"),
        make_payload("x", None),
    ]
    incremental_records = make_feed_records(
        [make_payload("b", "2025-02-21T12:00")], "2025-02-21T13:00", first_id=9
    )
    feed = make_feed(
        spark,
        make_feed_records(initial_payloads + ignored_payloads),
        incremental_records,
    )

    day1, day2 = (
        Loader(feed, reopen_lake(lake)).run(datetime(2025, 2, day, 2))
        for day in (21, 22)
    )
    files_before = read_data_files(lake.root)
    day3 = Loader(feed, reopen_lake(lake)).run(datetime(2025, 2, 23, 2))

    assert [
        (run.mode, run.records, run.cursor.created_date) for run in (day1, day2, day3)
    ] == [
        ("initial", 2, to_datetime("2025-02-20")),
        ("incremental", 1, to_datetime("2025-02-21T12:00")),
        ("incremental", 0, to_datetime("2025-02-23T02:00")),
    ]
    assert read_data_files(lake.root) == files_before
    assert all(path.name.endswith(".snappy.parquet") for path in files_before)
    assert values(lake.table.read(), "unique_key", "year", "month") == [
        ("a", "2025", "02"),
        ("b", "2025", "02"),
        ("edge", "2024", "02"),
    ]
    assert values(lake.archive.read("raw/2025/02/21"), "payload") == sorted(
        [initial_payloads[0], initial_payloads[2]]
    )
    assert values(lake.runs.read(), "run_no", "window_start", "records")[0] == (
        1,
        to_datetime("2024-02-22"),
        2,
    )


def test_load_reads_latest_version_as_of_run_time(spark, lake, either_join):
    feed = make_feed(
        spark,
        make_feed_records(
            [
                make_payload("closed since"),
                make_payload("closed later"),
                make_payload("redated"),
            ],
            "2025-06-01",
            first_id=10,
        ),
        make_feed_records(
            [
                make_payload("closed since", status="Closed"),
                make_payload("redated", None),
            ],
            NOW,
        ),
        make_feed_records(
            [make_payload("closed later", status="Closed")],
            NOW + timedelta(microseconds=1),
            first_id=20,
        ),
    )
    Loader(feed, lake).run(NOW)
    assert values(lake.table.read(), "unique_key") == ["closed later"]


@pytest.mark.parametrize(
    ("resume", "expected"),
    [
        (LoadWindow.from_next_record, ["b", "in a second", "later", None]),
        (LoadWindow.from_next_second, ["later"]),
    ],
)
def test_cursor_resume_strategies(spark, resume, expected):
    tied_payloads = [make_payload(key, "2025-06-01") for key in ("a", "A", "b", None)]
    later_payloads = [
        make_payload("in a second", "2025-06-01T00:00:01"),
        make_payload("later", "2025-06-01T00:00:01.000001"),
    ]
    records_df = make_feed(
        spark, make_feed_records(tied_payloads + later_payloads)
    ).take(resume(Cursor(to_datetime("2025-06-01"), "a", 1), NOW), NOW)
    assert {
        json.loads(payload)["unique_key"] for payload in values(records_df, "payload")
    } == set(expected)


def test_capped_runs_do_not_skip_records_with_tied_timestamps(spark, lake, caplog):
    payloads = [make_payload(None, descriptor=str(n)) for n in range(3)]
    payloads += [make_payload("b"), make_payload("a"), make_payload("z", "2025-05-01")]
    reports = Loader(make_feed(spark, make_feed_records(payloads)), lake).catch_up(
        NOW, LoadOptions(True, max_records=2)
    )
    assert [(run.records, run.hit_limit, run.cursor.unique_key) for run in reports] == [
        (2, True, "a"),
        (2, True, None),
        (2, True, None),
        (0, False, None),
    ]
    assert values(lake.table.read(), "unique_key") == ["a", "b", "z", None, None, None]
    assert caplog.text.count("reached its cap of 2") == 3


def test_failed_loads_preserve_cursor_and_retry_adds_no_duplicates(
    spark, lake, monkeypatch, caplog
):
    payloads = [
        make_payload("a", "2025-05-01"),
        make_payload(None, "2025-05-02"),
        make_payload("b", "2025-06-01"),
    ]
    loader = Loader(make_feed(spark, make_feed_records(payloads)), lake)

    def write_one_partition_then_fail(df):
        write_partitioned(df.where("month = '05'"), lake.table.folder)
        fail()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(lake.table, "append", write_one_partition_then_fail)
        loader.run(NOW)
    reopened_lake = reopen_lake(lake)
    loader = Loader(make_feed(spark, make_feed_records(payloads)), reopened_lake)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(reopened_lake.runs, "record", fail)
        loader.run(NOW)

    assert lake.runs.cursor() is None
    assert caplog.text.count("left the cursor unchanged") == 2
    assert loader.run(NOW).mode == "initial"
    assert values(
        lake.status(), "month", "row_count", "distinct_keys", "cursor_after"
    ) == [
        ("05", 2, 1, to_datetime("2025-06-01")),
        ("06", 1, 1, to_datetime("2025-06-01")),
    ]


def test_corrupt_cursor_raises_instead_of_starting_initial_load(spark, lake):
    run_log_path = Path(lake.root, "state/runs/0000000001.json")
    run_log_path.parent.mkdir(parents=True)
    # The JSON is intentionally truncated.
    run_log_path.write_text('{"cursor": ')
    with pytest.raises(ValueError):
        Loader(make_feed(spark, make_feed_records([make_payload()])), lake).run(NOW)


def test_backfill_inserts_late_and_historical_requests_idempotently(
    spark, lake, either_join
):
    default_fields = {"borough": "QUEENS", "complaint_type": "Noise"}
    existing_rows = [
        make_request_row("moved", "2020-01-01"),
        make_request_row("moved", "2020-01-01"),
        make_request_row(None, location="[1, 2]"),
    ]
    lake.table.append(create_df(spark, "requests", existing_rows))
    files_before = read_data_files(lake.table.folder.removeprefix("file:"))
    payloads = [
        make_payload("moved"),
        make_payload("old", "2023-08-01"),
        make_payload(None, **default_fields),
        make_payload(None),
        make_payload(None),
    ]
    loader = Loader(make_feed(spark, make_feed_records(payloads)), lake)

    assert [loader.backfill(NOW, lookback_days=730).records for _ in range(2)] == [5, 5]
    assert values(lake.table.read(), "unique_key", "year") == [
        ("moved", "2020"),
        ("moved", "2020"),
        ("old", "2023"),
        (None, "2025"),
        (None, "2025"),
    ]
    assert files_before and files_before.items() <= read_data_files(lake.root).items()
    assert values(lake.archive.inventory(), "folder", "records") == [
        ("raw/2025/07/01", 10)
    ]


def test_backfill_does_not_skip_backlog_of_capped_run(spark, lake):
    loader = Loader(
        make_feed(
            spark,
            make_feed_records(
                [make_payload(str(n), f"2025-0{n}-28") for n in range(1, 7)]
            ),
        ),
        lake,
    )
    capped_run = loader.run(NOW, LoadOptions(max_records=2))
    assert loader.backfill(NOW, lookback_days=7).cursor == capped_run.cursor
    loader.catch_up(NOW)
    assert values(lake.table.read(), "unique_key") == list("123456")


def test_short_window_filters_keys_before_shuffle_without_reparsing_json(spark, capsys):
    feed = make_feed(
        spark,
        make_feed_records([make_payload(str(n), f"2025-0{n}-28") for n in range(1, 7)]),
    )
    records_df = feed.take(LoadWindow.lookback(7, NOW), NOW)
    plan = get_physical_plan(records_df, capsys)
    assert "from_json" not in plan
    (pre_shuffle_plan,) = plan.partition("\n\n")[0].split("- Exchange")[1:]
    assert "BroadcastHashJoin LeftSemi" in pre_shuffle_plan
    assert values(records_df, "record_id") == [6]


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(
    spark, lake, either_join
):
    existing_rows = [
        make_request_row("moves", "2025-01-05"),
        make_request_row("moves", "2025-02-05"),
        make_request_row("aside", "2025-03-05"),
    ]
    existing_rows += [
        make_request_row(None, "2025-02-06"),
        make_request_row("twice", "2025-02-07"),
    ] * 2
    lake.table.append(create_df(spark, "requests", existing_rows))
    payloads = [
        make_payload("moves", "2025-04-01", status="Closed"),
        make_payload("moves", None),
        make_payload("new", "2025-02-01"),
    ]
    records_df = create_df(
        spark, "feed_records", make_feed_records([*payloads, make_payload(None)])
    )
    expected = [
        ("aside", "03", "Open"),
        ("moves", "04", "Closed"),
        ("new", "02", "Open"),
    ]
    expected += [("twice", "02", "Open")] * 2 + [(None, "02", "Open")] * 2

    merge.upsert_latest(lake.table, records_df)
    assert values(lake.table.read(), "unique_key", "month", "status") == expected
    assert lake.table.superseded_folders() == [
        f"{lake.table.folder}/{Month.of(2025, n).folder}" for n in (1, 2)
    ]
    files_before = read_data_files(lake.root)
    merge.upsert_latest(lake.table, records_df)
    assert values(lake.table.read(), "unique_key", "month", "status") == expected
    assert read_data_files(lake.root) == files_before


def test_upsert_deduplicates_identical_rows_and_detects_microsecond_changes(
    spark, lake
):
    lake.table.append(
        create_df(
            spark,
            "requests",
            [
                make_request_row("twice"),
                make_request_row("twice"),
                make_request_row("nudged", "2025-05-01"),
            ],
        )
    )
    default_fields = {"borough": "QUEENS", "complaint_type": "Noise"}
    updated_timestamp = "2025-05-01T00:00:00.000001"
    payloads = [
        make_payload("twice", **default_fields),
        make_payload("nudged", updated_timestamp, **default_fields),
    ]
    merge.upsert_latest(
        lake.table, create_df(spark, "feed_records", make_feed_records(payloads))
    )
    expected = [
        ("nudged", to_datetime(updated_timestamp)),
        ("twice", to_datetime("2025-06-01")),
    ]
    assert values(lake.table.read(), "unique_key", "created_date") == expected


def test_upsert_does_not_shuffle_unchanged_rows(spark, lake, either_join, monkeypatch):
    lake.table.append(
        create_df(spark, "requests", [make_request_row(str(n)) for n in range(2000)])
    )
    shuffled_row_counts = []
    original_arrange = merge.arranged_by_month

    def count_and_arrange(df):
        shuffled_row_counts.append(df.count())
        return original_arrange(df)

    monkeypatch.setattr(merge, "arranged_by_month", count_and_arrange)
    payloads = [make_payload(str(n), status="Closed") for n in range(0, 2000, 20)]
    merge.upsert_latest(
        lake.table, create_df(spark, "feed_records", make_feed_records(payloads))
    )
    expected = sorted((str(n), "Open" if n % 20 else "Closed") for n in range(2000))
    assert values(lake.table.read(), "unique_key", "status") == expected
    assert 100 <= sum(shuffled_row_counts) < 110


def test_upsert_is_correct_with_saturated_key_filter(
    spark, lake, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(merge, "BROADCAST_KEY_BYTES", 0)
    monkeypatch.setattr(key_filter, "MAX_CELLS", 1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    lake.table.add_columns(["channel"])
    existing_df = create_df(
        spark,
        "requests",
        [make_request_row(key) for key in (None, *map(str, range(300)))] * 2,
    )
    lake.table.append(existing_df.selectExpr("*", "'APP' AS channel"))
    payloads = [make_payload(str(n), "2025-07-01") for n in range(0, 302, 2)]
    merge.upsert_latest(
        lake.table, create_df(spark, "feed_records", make_feed_records(payloads))
    )
    updated_rows = [(str(n), "07", "APP") for n in range(0, 300, 2)]
    unchanged_rows = [(str(n), "06", "APP") for n in range(1, 300, 2)]
    expected = (
        sorted([*updated_rows, *unchanged_rows * 2, ("300", "07", None)])
        + [(None, "06", "APP")] * 2
    )
    assert values(lake.table.read(), "unique_key", "month", "channel") == expected


def test_backfilled_columns_use_latest_string_value_and_persist_across_writes(
    spark, lake
):
    lake.table.append(
        create_df(
            spark,
            "requests",
            [
                make_request_row("a"),
                make_request_row("a"),
                make_request_row(None),
                make_request_row("b", "2025-01-01"),
            ],
        )
    )
    payloads = [
        make_payload("a", channel="PHONE", corner="Elm"),
        make_payload("a", channel=""),
        make_payload(None, channel="APP"),
    ]
    payloads += [
        make_payload("a", channel=5, corner={"x": "y"}),
        make_payload("a", corner=None),
        make_payload("new", channel="APP"),
    ]
    records_df = create_df(spark, "feed_records", make_feed_records(payloads))
    backfill_columns(lake.table, records_df, ["channel", "corner"])
    files_before = read_data_files(lake.root)
    backfill_columns(lake.table, records_df, ["channel", "corner"])
    assert (
        read_data_files(lake.root) == files_before
        and len(lake.table.superseded_folders()) == 1
    )

    other_db_table = Lake(spark, lake.root, generate_scratch_database_name()).table
    other_db_table.append(create_df(spark, "requests", [make_request_row("c")]))
    merge.upsert_latest(
        other_db_table,
        create_df(spark, "feed_records", make_feed_records([make_payload("d")])),
    )
    expected = [("a", "", "Elm")] * 2 + [
        (key, None, None) for key in ("b", "c", "d", None)
    ]
    assert (
        values(lake.table.open().read(), "unique_key", "channel", "corner") == expected
    )
    with pytest.raises(ValueError):
        lake.table.add_columns(["status"])


def test_upsert_updates_added_columns_and_replay_restores_them(spark, lake, tmp_path):
    added_columns = ["channel", "corner"]
    lake.table.add_columns(added_columns)
    earlier_payloads = [
        make_payload("a", channel="PHONE", corner="Elm"),
        make_payload("b", channel="APP"),
    ]
    later_payloads = [
        make_payload("a", status="Closed", channel=5),
        make_payload("b", channel="WEB"),
        make_payload("c", corner=""),
    ]
    records = make_feed_records(earlier_payloads + later_payloads)
    for batch in (records[:2], records[2:]):
        merge.upsert_into_lake(lake, create_df(spark, "feed_records", batch), NOW)
    files_before = read_data_files(lake.root)
    merge.upsert_latest(lake.table, create_df(spark, "feed_records", records))
    assert read_data_files(lake.root) == files_before

    replay_table = Lake(
        spark, str(tmp_path / "copy"), generate_scratch_database_name()
    ).table
    replay_archive(lake, replay_table)
    expected = [("a", "PHONE", "Elm"), ("b", "WEB", None), ("c", None, "")]
    assert (
        values(lake.table.read(), "unique_key", *added_columns)
        == values(replay_table.read(), "unique_key", *added_columns)
        == expected
    )


def test_validated_load_routes_each_record_to_table_or_quarantine(spark, lake, caplog):
    # The first payload is intentionally truncated.
    rejected = ['{"unique_key": "1', None, make_payload("undated", None)]
    accepted = [make_payload("far", latitude="41.1")] * 2 + [
        make_payload("", "2030-01-01", latitude=41)
    ]
    load_with_validation(
        create_df(spark, "feed_records", make_feed_records(rejected + accepted)),
        lake,
        NOW,
    )
    assert values(lake.quarantined("records"), "record_id", "payload", "reason") == [
        (1, rejected[0], "unreadable"),
        (2, None, "unreadable"),
        (3, rejected[2], "undated"),
    ]
    assert values(lake.table.read(), "unique_key") == ["", "far", "far"]
    expected_violations = {
        "null_unique_key": 0,
        "null_created_date": 1,
        "invalid_lat_lng": 2,
        "future_dates": 1,
    }
    assert [
        record.args for record in caplog.records if record.levelno == logging.WARNING
    ] == [expected_violations]


def test_rebuild_quarantines_malformed_files(spark, lake):
    truncated_body = f"[{make_payload('lost')}, {{"
    earlier_body = f"[{make_payload('a', None)}, {make_payload('a', status='first')}]"
    bodies = [
        f"[{make_payload('a', status='second')}]",
        earlier_body,
        truncated_body,
        "[]",
    ]
    files = [
        {"file_id": n, "run_date": date(2025, 6, 9 - n), "body": body}
        for n, body in enumerate(bodies)
    ]
    files.append(
        {
            "file_id": 9,
            "run_date": None,
            "body": f"[{make_payload('a', status='last')}, {make_payload('b')}]",
        }
    )
    report = rebuild_from_array_files(create_df(spark, "archive_files", files), lake)
    assert report == RebuildReport(
        records=5, undated_records=1, unreadable_files=1, files_without_run_date=1
    )
    assert values(lake.table.read(), "unique_key", "status") == [
        ("a", "first"),
        ("b", "Open"),
    ]
    assert values(lake.quarantined("files"), "file_id", "body") == [(2, truncated_body)]


def test_replay_restores_table_from_archive(spark, lake):
    earlier_records = make_feed_records(
        [make_payload("a", "2025-01-01"), make_payload(None, "2025-01-02")]
    )
    later_records = make_feed_records(
        [make_payload("a", status="In Progress"), make_payload("b")],
        "2025-06-02",
        first_id=3,
    )
    for now in (to_datetime("2025-02-01"), NOW):
        Loader(make_feed(spark, earlier_records, later_records), lake).run(now)
    replay_table = create_scratch_lake(spark).table
    replay_archive(lake, replay_table)
    assert len(values(replay_table.read(), *COLUMNS)) == 3
    assert values(replay_table.read(), *COLUMNS) == values(lake.table.read(), *COLUMNS)


def test_replay_applies_upserts_and_validated_loads_and_skips_failed_runs(
    spark, lake, monkeypatch
):
    def make_records_df(*payloads):
        return create_df(spark, "feed_records", make_feed_records(payloads))

    load_with_validation(
        make_records_df(
            *[make_payload("twice"), make_payload("merged"), make_payload(None)] * 2
        ),
        lake,
        NOW,
    )
    assert lake.runs.cursor() is None
    cursor = (
        Loader(
            PublishedFeed(
                make_records_df(
                    make_payload("a"), make_payload("twice", borough="BRONX")
                )
            ),
            lake,
        )
        .run(NOW)
        .cursor
    )
    merge.upsert_into_lake(
        lake,
        make_records_df(
            make_payload("a", status="Closed"), make_payload("merged", status="Closed")
        ),
        NOW,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(merge, "upsert_latest", fail)
        merge.upsert_into_lake(
            lake, make_records_df(make_payload("a", status="Lost")), NOW
        )

    replay_table = create_scratch_lake(spark).table
    assert len(replay_archive(lake, replay_table).skipped_batches) == 1
    expected = [
        ("a", "Closed"),
        ("merged", "Closed"),
        *[("twice", "Open")] * 2,
        *[(None, "Open")] * 2,
    ]
    assert values(replay_table.read(), "unique_key", "status") == expected
    assert (count_differences(lake.table, replay_table), lake.runs.cursor()) == (
        (0, 0),
        cursor,
    )
    replay_table.append(replay_table.read().where("unique_key = 'twice'"))
    assert count_differences(lake.table, replay_table) == (0, 2)
    with pytest.raises(ValueError, match="already has rows"):
        replay_archive(lake, replay_table)


def test_retention_deletes_only_expired_batches_from_current_run(spark, lake, caplog):
    def make_files_df(*days):
        rows = [
            {
                "file_id": day,
                "run_date": date(2025, 6, day),
                "body": f"[{make_payload(str(day))}]",
            }
            for day in days
        ]
        return create_df(spark, "archive_files", rows)

    def run_retention():
        report_df = expire_array_files(
            lake, create_df(spark, "requests", [make_request_row("2")])
        )
        return [
            row[1:]
            for row in values(
                report_df, "run_date", "expired", "files_left", "lost_keys"
            )
        ]

    reopen_lake(lake).archive.write_array_files(make_files_df(1))
    lake.archive.write_array_files(make_files_df(2, 3, 4, 11))
    assert run_retention() == [
        (True, 1, 0),
        (True, 0, 0),
        (True, 0, 1),
        (False, 1, 0),
        (False, 1, 0),
    ]
    assert run_retention() == [(True, 1, 0), (False, 1, 0), (False, 1, 0)]
    assert "1 expired dates hold batches of earlier runs" in caplog.text


def test_summary_skips_already_applied_batches(spark, tmp_path):
    requests_df = create_df(spark, "requests", [make_request_row(borough=None)])
    applied = [
        DailySummary(spark, str(tmp_path)).add_batch(batch_id, requests_df)
        for batch_id in ("one", "two", "one")
    ]
    assert applied == [True, True, False]
    assert values(DailySummary(spark, str(tmp_path)).read(), "borough", "count") == [
        (None, 2)
    ]


def test_options_use_defaults_and_ignore_unknown_keys():
    assert LoadOptions.from_json('{"reason": [1]}') == LoadOptions(
        False, 10_000, 365, None
    )
    assert LoadOptions.from_json('{"test_end_date": "2025-01-31"}').run_time(
        NOW
    ) == to_datetime("2025-01-31T23:59:59")


@pytest.mark.parametrize(
    "event",
    [
        None,
        "",
        "[]",
        '{"max_records": ',
        '{"note": NaN}',
        '{"max_records": "5"}',
        '{"max_records": true}',
        '{"max_records": 1.5}',
        '{"max_records": -1}',
        '{"force_initial_load": 1}',
        '{"initial_lookback_days": null}',
        '{"initial_lookback_days": 99999999}',
        '{"test_end_date": "2025-13-40"}',
        '{"test_end_date": "20250131"}',
    ],
)
def test_rejects_invalid_options(event):
    with pytest.raises(InvalidOptions):
        LoadOptions.from_json(event).run_time(NOW)


def simulate_events(data_dir):
    """Yield the expected result of each scheduled run by simulating it record by record."""
    connection = database(data_dir)
    columns = "published_at, record_id, unique_key, status, created_date"
    versions = connection.sql(
        f"SELECT {columns} FROM {sql_parts.PARSED_FEED} ORDER BY 1, 2"
    ).fetchall()
    cursor = None
    for event_id, fired_at, event_json in connection.sql(
        "FROM load_events ORDER BY fired_at, event_id"
    ).fetchall():
        try:
            options = LoadOptions.from_json(event_json)
        except InvalidOptions:
            yield event_id, "error", None, None, None, None, None
            continue
        end = options.run_time(fired_at)
        is_initial = options.force_initial_load or cursor is None
        if is_initial:
            start = datetime.fromordinal(
                end.toordinal() - options.initial_lookback_days
            )
        else:
            start = cursor + timedelta(seconds=1)
        latest_by_key = {
            record_id if key is None else key: fields
            for published_at, record_id, key, *fields in versions
            if published_at <= fired_at
        }
        active_timestamps = [
            created
            for status, created in latest_by_key.values()
            if status in ("Open", "In Progress") and created
        ]
        loaded_timestamps = sorted(
            created
            for created in active_timestamps
            if start <= created <= end and (is_initial or created != start)
        )
        loaded_timestamps = loaded_timestamps[: options.max_records]
        cursor = loaded_timestamps[-1] if loaded_timestamps else end
        mode = "initial" if is_initial else "incremental"
        yield event_id, mode, end, start, len(loaded_timestamps), len(
            loaded_timestamps
        ) >= options.max_records, cursor


def test_scheduled_runs_match_simulation(spark, data_dir):
    runs_df = scheduled_load_runs(spark, data_dir)
    assert values(runs_df, *runs_df.columns) == sorted(simulate_events(data_dir))
