"""Tests for tables, the archive, journals and caches, including recovery from mid-job failures."""

import shutil
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from civiclake.loads.merge import upsert_latest
from civiclake.plans.settings import generate_scratch_database_name
from civiclake.reports.dashboard import PublishedDashboard
from civiclake.schema import COLUMNS, REQUEST_SCHEMA
from civiclake.storage import keyed_table, sql_cache
from civiclake.storage.compaction import compact, count_data_files
from civiclake.storage.journal import Journal
from civiclake.storage.keyed_table import KeyedTable
from civiclake.storage.paths import ClusterPath
from civiclake.storage.request_table import (
    Month,
    RequestTable,
    read_partitioned,
    write_partitioned,
)
from civiclake.storage.scratch import (
    get_checkpoint_root,
    materialize,
    materialize_result,
)
from civiclake.storage.sql_cache import SqlCache
from civiclake.storage.views import create_recent_view
from tests.support.rows import (
    create_df,
    make_payload,
    make_feed_records,
    make_request_row,
    values,
    write_parquet,
)


def create_requests_df(spark, *rows):
    return create_df(spark, "requests", rows)


def reopen_in_new_catalog(table):
    """Open the same files under a new database to simulate an application with its own catalog."""
    return RequestTable(
        table.spark, table.root, generate_scratch_database_name()
    ).open()


def fail(*arguments):
    raise OSError("made up for the test")


@pytest.fixture
def fragmented(spark, lake):
    for _ in range(3):
        rows = (
            make_request_row("a", "2025-01-01"),
            make_request_row(None, "2025-01-09"),
            make_request_row("b", "2025-02-01"),
        )
        lake.table.append(create_requests_df(spark, *rows))
    lake.table.append(create_requests_df(spark, make_request_row("c", "2025-03-01")))
    return lake.table


def test_partitions_are_visible_only_after_registration(spark, lake):
    table = lake.table
    write_partitioned(
        create_requests_df(
            spark,
            make_request_row("a", "2025-02-01"),
            make_request_row("b", "2025-11-01"),
        ),
        table.folder,
    )
    table.declare()
    assert table.read().count() == 0
    table.add_partition(2025, 2)
    table.add_partition("2025", "02")
    assert values(table.read(), "unique_key", "month") == [("a", "02")]
    for _ in range(2):
        table.declare()
        table.discover_partitions()
        assert values(table.partitions(), "partition_name") == [
            "year=2025/month=02",
            "year=2025/month=11",
        ]
    assert spark.catalog.getTable(table.name).tableType == "EXTERNAL"
    assert (
        spark.catalog.getDatabase(table.database).description == "City service requests"
    )
    with pytest.raises(ValueError):
        Month.of(2025, 13)


def test_rejects_table_name_registered_by_another_lake(spark, lake, tmp_path):
    lake.table.open()
    with pytest.raises(ValueError, match="use another database"):
        RequestTable(spark, str(tmp_path / "other"), lake.table.database).append(
            create_requests_df(spark, make_request_row())
        )
    assert lake.table.read().count() == 0


def test_files_with_different_schemas_are_read_by_column_name(spark, tmp_path):
    requests_df = create_requests_df(
        spark, make_request_row(created="2025-02-01", bbl="007")
    )
    for batch_df in (
        requests_df.drop("bbl"),
        requests_df.withColumn("channel", F.lit("APP")),
        requests_df.select(*reversed(COLUMNS)),
    ):
        write_partitioned(batch_df, str(tmp_path))
    result_df = read_partitioned(spark, str(tmp_path))
    assert result_df.dtypes == requests_df.dtypes
    assert values(result_df, "bbl", "month") == [
        ("007", "02"),
        ("007", "02"),
        (None, "02"),
    ]


def test_compaction_preserves_rows_and_supports_later_appends(spark, fragmented):
    expected_rows = values(fragmented.read(), *COLUMNS)
    report = values(
        compact(fragmented),
        "month",
        "row_count",
        "distinct_keys",
        "files_before",
        "files_after",
    )
    assert report == [("01", 6, 1, 3, 1), ("02", 3, 1, 3, 1), ("03", 1, 1, 1, 1)]
    assert values(fragmented.read(), *COLUMNS) == expected_rows
    assert len(fragmented.superseded_folders()) == 2

    reopen_in_new_catalog(fragmented).append(
        create_requests_df(
            spark,
            make_request_row("late", "2025-01-31"),
            make_request_row("new", "2025-04-01"),
        )
    )
    assert fragmented.open().read().count() == len(expected_rows) + 2


def test_copied_lake_reads_its_own_files(spark, lake, fragmented, tmp_path):
    compact(fragmented)
    copied_table = RequestTable(
        spark,
        str(shutil.copytree(lake.root, tmp_path / "copy")),
        generate_scratch_database_name(),
    ).open()
    assert copied_table.read().count() == 10
    assert all("/copy/" in file for file in copied_table.read().inputFiles())


def test_compaction_splits_large_partition_into_multiple_files(spark, lake):
    for _ in range(4):
        lake.table.append(create_requests_df(spark, *[make_request_row()] * 100))
    report_df = compact(
        lake.table,
        target_file_bytes=count_data_files(lake.table).first().bytes // 2 + 1,
    )
    assert values(report_df, "row_count", "files_before", "files_after") == [
        (400, 4, 2)
    ]


@pytest.mark.parametrize(
    "step",
    [(Journal, "append"), (RequestTable, "_alter")],
    ids=["before commit", "after commit"],
)
def test_failed_compaction_does_not_lose_or_duplicate_rows(
    spark, fragmented, monkeypatch, step
):
    expected_keys = values(fragmented.read(), "unique_key")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(*step, fail)
        compact(fragmented)
    assert values(fragmented.read(), "unique_key") == expected_keys
    fragmented.append(create_requests_df(spark, make_request_row(None, "2025-01-01")))
    assert values(compact(fragmented), "files_after") == [1, 1, 1]
    assert values(reopen_in_new_catalog(fragmented).read(), "unique_key") == [
        *expected_keys,
        None,
    ]


def test_reading_by_path_reflects_compactions_upserts_and_later_appends(
    spark, fragmented
):
    compact(fragmented)
    upsert_latest(
        fragmented,
        create_df(
            spark,
            "feed_records",
            make_feed_records([make_payload("b", "2025-05-01", status="Closed")]),
        ),
    )
    fragmented.append(create_requests_df(spark, make_request_row("late", "2025-01-31")))
    expected_rows = values(fragmented.read(), *COLUMNS)
    assert values(read_partitioned(spark, fragmented.folder), *COLUMNS) == expected_rows

    reopen_in_new_catalog(fragmented).settle()
    assert (
        values(spark.read.schema(REQUEST_SCHEMA).parquet(fragmented.folder), *COLUMNS)
        == expected_rows
    )
    assert values(fragmented.open().read(), *COLUMNS) == expected_rows


def test_in_place_compaction_recovers_from_failure_at_each_rename(
    spark, lake, fragmented, tmp_path, monkeypatch
):
    expected_keys = values(fragmented.read(), "unique_key")
    move_to = ClusterPath.move_to
    compact(fragmented)
    # Six failure points: two journal entries, plus two renames for each of two monthly partitions.
    for allowed_renames in range(6):
        root = shutil.copytree(lake.root, tmp_path / f"copy-{allowed_renames}")
        table, renames = RequestTable(
            spark, str(root), generate_scratch_database_name()
        ), iter([move_to] * allowed_renames)
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(
                ClusterPath, "move_to", lambda *paths: next(renames, fail)(*paths)
            )
            table.settle()
        assert (
            values(read_partitioned(spark, table.folder), "unique_key") == expected_keys
        )
        assert values(table.open().read(), "unique_key") == expected_keys
        table.settle()
        assert values(spark.read.parquet(table.folder), "unique_key") == expected_keys

    assert values(compact(fragmented, in_place=True), "files_after") == [1, 1, 1]
    assert len(list(Path(lake.root, "processed").rglob("*.parquet"))) == 3
    assert len(fragmented.superseded_folders()) == 2


def test_archive_returns_payloads_byte_for_byte(spark, lake):
    # Synthetic malformed payloads.
    payloads = ['{\r\n "a": "噪音 \U0001f6a7"\n}', "\x00﻿", " ", '{"cut']
    records_df = create_df(
        spark,
        "feed_records",
        make_feed_records([*payloads, "", None], "2025-02-20T02:00:01"),
    )
    lake.archive.write_history(records_df)
    lake.archive.write_history(records_df)
    assert values(lake.archive.read(), "payload") == sorted(payloads * 2)
    assert values(
        lake.archive.inventory(), "run_date", "records", "distinct_payloads"
    ) == [(date(2025, 2, 21), 8, 4)]
    assert len(list(Path(lake.root, "raw/2025/02/21").iterdir())) == 2


def test_keyed_table_keeps_latest_row_per_key_when_compacting_parts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_parts=2)
    expected = {}
    for step, keys in enumerate(
        [range(3000), [1, None], [1, 2], [None], range(2, 9000)]
    ):
        table.merge(
            spark.createDataFrame([(key, step) for key in keys], "key int, step int"),
            progress=step,
        )
        expected |= dict.fromkeys(keys, step)
        rows = table.read().collect()
        assert (dict(rows), len(rows), table.progress()) == (
            expected,
            len(expected),
            step,
        )
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


@pytest.mark.parametrize("broadcast_hashes", [0, 100])
def test_add_counts_increments_latest_stored_counts(
    spark, tmp_path, monkeypatch, broadcast_hashes
):
    monkeypatch.setattr(keyed_table, "BROADCAST_HASHES", broadcast_hashes)
    table = KeyedTable(spark, str(tmp_path), ["a", "b"])
    # The first two keys have the same hash, because hashing skips nulls.
    for batch in (
        [("x", None, 1), (None, "x", 2)],
        [("x", None, 10), (None, None, 3)],
        [("x", None, 100)],
    ):
        table.add_counts(spark.createDataFrame(batch, "a string, b string, count long"))
    assert values(table.read(), "a", "b", "count") == [
        ("x", None, 111),
        (None, "x", 2),
        (None, None, 3),
    ]


def test_failed_merge_leaves_keyed_table_unchanged(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2), progress="first")
    snapshot_df = table.read()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "append", fail)
        table.merge(spark.range(5), progress="second")
    assert (values(table.read(), "id"), table.progress()) == ([0, 1], "first")
    table.replace(spark.range(7, 8))
    assert (values(table.read(), "id"), values(snapshot_df, "id")) == ([7], [0, 1])


def test_sql_results_are_cached_until_any_application_loads_data(spark, lake):
    lake.table.append(create_requests_df(spark, make_request_row("a")))
    cache = SqlCache(lake.table)
    statement = (
        f"SELECT count(*), count(*) FROM {lake.table.name} WHERE status = :status"
    )
    cached_df = cache.run(statement, {"status": "Open"})
    assert cache.run(statement, {"status": "Open"}) is cached_df
    assert tuple(cache.run(statement, {"status": "x' OR '1'='1"}).first()) == (0, 0)
    reopen_in_new_catalog(lake.table).append(
        create_requests_df(
            spark, make_request_row("b"), make_request_row("c", "2025-08-01")
        )
    )
    assert (
        tuple(cached_df.first()),
        tuple(cache.run(statement, {"status": "Open"}).first()),
    ) == ((1, 1), (3, 3))

    zero_ttl_cache = SqlCache(lake.table, max_age=timedelta(0))
    assert zero_ttl_cache.run("SELECT 1") is not zero_ttl_cache.run("SELECT 1")


def test_sql_cache_picks_up_externally_added_files_after_expiry(
    spark, lake, monkeypatch
):
    clock = SimpleNamespace(monotonic=lambda: 0)
    monkeypatch.setattr(sql_cache, "time", clock)
    lake.table.append(create_requests_df(spark, make_request_row("a")))
    cache = SqlCache(lake.table)
    statement = f"SELECT count(*) FROM {lake.table.name}"
    assert cache.run(statement).first()[0] == 1
    for month in ("06", "07"):
        write_parquet(
            Path(lake.root, f"processed/year=2025/month={month}/outside.parquet"),
            "requests",
            [make_request_row("b")],
        )
    assert cache.run(statement).first()[0] == 1
    clock.monotonic = lambda: 3600
    assert cache.run(statement).first()[0] == 3


def test_cached_sql_results_preserve_row_order(spark, lake, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = SqlCache(lake.table).run(
        "SELECT id, repeat(md5(string(id)), id) FROM range(200) ORDER BY id"
    )
    assert [row.id for row in result_df.collect()] == list(range(200))


def test_recent_view_reflects_current_date_and_new_rows(spark, lake):
    year = date.today().year
    view = f"{lake.table.database}.recent"
    create_recent_view(spark, view, lake.table.open().name)
    lake.table.append(
        create_requests_df(
            spark,
            *(
                make_request_row(str(years_ago), f"{year - years_ago}-06-01")
                for years_ago in (3, 0, -1)
            ),
        )
    )
    assert [row.unique_key for row in spark.table(view).collect()] == ["-1", "0"]


def test_dashboard_refresh_replaces_both_panels_and_points(spark, tmp_path):
    dashboard = PublishedDashboard(spark, str(tmp_path))
    for latitude, row_count in ((40.1, 3), (40.2, 1)):
        dashboard.refresh(
            create_requests_df(
                spark,
                *[make_request_row(latitude=latitude, longitude=-74.0)] * row_count,
            ),
            zip_code="",
        )
    assert set(values(dashboard.panels(), "count")) == {1}
    assert values(dashboard.points(), "latitude") == [40.2]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(1), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_completed_job_deletes_only_its_own_scratch_tables(spark):
    input_df = materialize(spark.range(3), "given")
    intermediate_dfs = []

    def run_job():
        intermediate_dfs.append(
            materialize_result(lambda: materialize(input_df, "inner"), "step")
        )
        return intermediate_dfs[0]

    result_df = materialize_result(run_job, "result")
    assert values(result_df, "id") == values(input_df, "id") == [0, 1, 2]
    assert not any(
        ClusterPath(spark, file).exists() for file in intermediate_dfs[0].inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert get_checkpoint_root(make_fake_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_fake_session("yarn"))
