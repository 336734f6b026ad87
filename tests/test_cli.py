"""Tests for the CLI commands, in typical workflow order."""

import pytest

from civiclake.cli import main
from civiclake.plans.settings import generate_scratch_database_name
from tests.support.rows import make_payload, make_feed_records, values, write_parquet


@pytest.fixture(autouse=True)
def default_database(spark):
    yield
    spark.catalog.setCurrentDatabase("default")


def test_end_to_end_from_initial_load_to_dashboard(spark, lake, tmp_path, capsys):
    def run_cli(command, *args):
        main(
            [
                command,
                "--lake",
                lake.root,
                "--database",
                lake.table.database,
                *map(str, args),
            ]
        )
        return capsys.readouterr().out

    feed_path = tmp_path / "feed.parquet"
    changes_path = tmp_path / "changes.parquet"
    inbox_dir = tmp_path / "inbox"
    payloads = [
        make_payload("a", borough="BRONX"),
        make_payload("b"),
        make_payload("old", "2024-01-01"),
    ]
    write_parquet(feed_path, "feed_records", make_feed_records(payloads))
    write_parquet(
        changes_path,
        "feed_records",
        make_feed_records([make_payload("b", status="Closed")]),
    )
    write_parquet(
        inbox_dir / "1.parquet",
        "feed_records",
        make_feed_records([make_payload("b"), make_payload("c")]),
    )

    assert "records=2" in run_cli(
        "load", "--records", feed_path, "--now", "2025-07-01T02:00"
    )
    assert "records=3" in run_cli(
        "backfill", "--records", feed_path, "--now", "2025-07-01T02:00", "--days", 730
    )
    run_cli("upsert", "--records", changes_path)
    run_cli("stream", "--inbox", inbox_dir)
    assert "processed/year=2025/month=06" in run_cli("compact")
    assert "2025-06-01 00:00:00" in run_cli("status")

    statement = "SELECT * FROM distinct_requests WHERE status = :status"
    run_cli(
        "sql", statement, "--param", "status", "Open", "--output", tmp_path / "open"
    )
    assert values(spark.read.parquet(str(tmp_path / "open")), "unique_key") == [
        "a",
        "c",
        "old",
    ]
    run_cli(
        "dashboard",
        "--end",
        "2025-07-01",
        "--boroughs",
        "--output",
        tmp_path / "panels",
    )
    assert values(
        spark.read.parquet(str(tmp_path / "panels")).where("panel = 'total'"), "count"
    ) == [2]


def test_rebuild_from_json_files(spark, tmp_path):
    archive_file = tmp_path / "archive/2025/06/02/data.json"
    archive_file.parent.mkdir(parents=True)
    archive_file.write_text(f"[{make_payload('a')},\n{make_payload('b')}]")
    database = generate_scratch_database_name()
    main(
        [
            "rebuild",
            "--lake",
            str(tmp_path / "lake"),
            "--database",
            database,
            "--files",
            str(tmp_path / "archive"),
        ]
    )
    assert values(spark.table(f"{database}.service_requests"), "unique_key") == [
        "a",
        "b",
    ]


def test_plans_are_listed_and_run_by_name(sample_dir, capsys):
    main(["plans"])
    assert "borough_counts: Complaints per borough." in capsys.readouterr().out
    main(["plan", "borough_counts", "--data", sample_dir])
    assert "STATEN ISLAND" in capsys.readouterr().out


def test_load_fails_fast_on_invalid_options(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "load",
                "--lake",
                str(tmp_path),
                "--records",
                "unused",
                "--options",
                '{"max_records": "all"}',
            ]
        )
    assert "max_records must be of type int" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
