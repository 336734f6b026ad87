"""The command line: one command for each job that a scheduler or an analyst starts."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.loads.columns import backfill_columns
from civiclake.loads.lake import Lake
from civiclake.loads.loader import Loader
from civiclake.loads.merge import upsert_into_lake
from civiclake.loads.options import InvalidOptions, LoadOptions
from civiclake.loads.rebuild import rebuild_from_array_files, replay_archive
from civiclake.plans.registry import PLANS
from civiclake.reports.dashboard import PublishedDashboard
from civiclake.reports.filters import RequestFilter
from civiclake.schema import RECORD_SCHEMA
from civiclake.session import build_session
from civiclake.sources.json_files import read_array_files
from civiclake.sources.live_feed import LiveFeed
from civiclake.sources.published_feed import PublishedFeed
from civiclake.storage import views
from civiclake.storage.compaction import compact
from civiclake.streaming.feed_jobs import Ingest

TOKEN_ENV_VAR = "CIVICLAKE_FEED_TOKEN"

Arguments = argparse.Namespace


def _load(arguments: Arguments) -> None:
    """Take what is new from the feed into the lake."""
    options = LoadOptions.from_json(arguments.options)
    loader = _build_loader(arguments)
    reports = (
        loader.catch_up(arguments.now, options)
        if arguments.catch_up
        else [loader.run(arguments.now, options)]
    )
    print(*reports, sep="\n")


def _backfill(arguments: Arguments) -> None:
    """Load a past period again, adding only what the table lacks."""
    print(_build_loader(arguments).backfill(arguments.now, arguments.days))


def _upsert(arguments: Arguments) -> None:
    """Bring stored requests up to their latest published version."""
    lake = _lake(arguments)
    upsert_into_lake(lake, _records(lake.spark, arguments.records), arguments.now)


def _columns(arguments: Arguments) -> None:
    """Add undeclared fields to the table as text columns, and fill them from the lake's archive."""
    lake = _lake(arguments)
    backfill_columns(lake.table, lake.archive.read(), arguments.names)


def _stream(arguments: Arguments) -> None:
    """Append active requests as files of records arrive in a folder."""
    lake = _lake(arguments)
    Ingest(lake).start(
        arguments.inbox, f"{lake.root}/state/stream", every=arguments.every
    ).awaitTermination()


def _rebuild(arguments: Arguments) -> None:
    """Fill the table from archived JSON files, or from the archive of another lake."""
    lake = _lake(arguments)
    if arguments.files:
        print(
            rebuild_from_array_files(
                read_array_files(lake.spark, arguments.files), lake
            )
        )
    else:
        print(replay_archive(Lake(lake.spark, arguments.from_lake), lake.table))


def _compact(arguments: Arguments) -> None:
    """Merge small files, and list the folders that are no longer read."""
    table = _lake(arguments).table
    _write_or_show(
        compact(table, in_place=arguments.in_place).orderBy("year", "month"), arguments
    )
    print(*table.superseded_folders(), sep="\n")


def _status(arguments: Arguments) -> None:
    """Show the latest runs and what each month holds."""
    lake = _lake(arguments)
    lake.runs.read().orderBy("run_no", ascending=False).show(
        arguments.rows, truncate=False
    )
    _write_or_show(lake.status().orderBy("year", "month"), arguments)


def _dashboard(arguments: Arguments) -> None:
    """Publish the dashboard's panels in the lake, by default for the past year."""
    chosen = {
        name: getattr(arguments, name) for name in ("boroughs", "statuses", "start")
    }
    selection = RequestFilter.past_year(arguments.end)
    selection = replace(
        selection,
        **{name: value for name, value in chosen.items() if value is not None},
    )
    lake = _lake(arguments)
    dashboard = PublishedDashboard(lake.spark, f"{lake.root}/dashboard")
    dashboard.refresh(selection.read(lake.table.open()), arguments.zip)
    _write_or_show(dashboard.panels(), arguments)


def _sql(arguments: Arguments) -> None:
    """Run SQL over service_requests and the views recent_requests and distinct_requests."""
    table = _lake(arguments).table.open()
    table.spark.catalog.setCurrentDatabase(table.database)
    views.create_recent_view(table.spark, "recent_requests", table.name)
    views.create_deduplicated_view(table.spark, "distinct_requests", table.name)
    _write_or_show(
        table.spark.sql(arguments.statement, args=dict(arguments.param)), arguments
    )


def _plan(arguments: Arguments) -> None:
    """Run a ready-made job over a folder of input tables."""
    _write_or_show(
        PLANS[arguments.name].run(build_session(), arguments.data), arguments
    )


def _plans(arguments: Arguments) -> None:
    """List the ready-made jobs."""
    for name, plan in PLANS.items():
        print(f"{name}: {plan.run.__doc__}")


def _lake(arguments: Arguments) -> Lake:
    return Lake(build_session(), arguments.lake, arguments.database)


def _records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def _build_loader(arguments: Arguments) -> Loader:
    lake = _lake(arguments)
    if arguments.url:
        return Loader(
            LiveFeed(lake.spark, arguments.url, os.environ.get(TOKEN_ENV_VAR)), lake
        )
    return Loader(PublishedFeed(_records(lake.spark, arguments.records)), lake)


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    lake, feed, clock, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lake.add_argument("--lake", required=True, help="the lake's root folder")
    lake.add_argument(
        "--database", default="civic", help="the catalog database of the table"
    )
    source = feed.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--records", help="Parquet with record_id, published_at and payload"
    )
    source.add_argument(
        "--url", help=f"the live feed; its access token is read from {TOKEN_ENV_VAR}"
    )
    clock.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the city's wall-clock time",
    )
    output.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing it",
    )
    output.add_argument("--rows", type=int, default=50, help="how many rows to show")

    parser = argparse.ArgumentParser(
        prog="civiclake", description="Loads and analyzes city service requests."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Arguments], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(run=run)
        return added

    load = command(_load, lake, feed, clock)
    load.add_argument(
        "--options", default="{}", help='JSON, such as {"max_records": 10000}'
    )
    load.add_argument(
        "--catch-up",
        action="store_true",
        help="keep running until a run stays under the cap",
    )
    command(_backfill, lake, feed, clock).add_argument(
        "--days", type=int, required=True, help="how far to reach back"
    )
    command(_upsert, lake, clock).add_argument(
        "--records", required=True, help="Parquet with the published versions"
    )
    command(_columns, lake).add_argument("names", nargs="+", help="the fields to add")
    stream = command(_stream, lake)
    stream.add_argument(
        "--inbox",
        required=True,
        help="the folder that Parquet files of records arrive in",
    )
    stream.add_argument(
        "--every", help='keep watching at this interval, such as "5 minutes"'
    )
    archive = command(_rebuild, lake).add_mutually_exclusive_group(required=True)
    archive.add_argument(
        "--files", help="a folder of YYYY/MM/DD/*.json files, each one JSON array"
    )
    archive.add_argument("--from-lake", help="the root folder of the lake to copy")
    compaction = command(_compact, lake, output)
    compaction.add_argument(
        "--in-place",
        action="store_true",
        help="leave every month's files in its own folder",
    )
    command(_status, lake, output)
    dashboard = command(_dashboard, lake, output)
    dashboard.add_argument("--boroughs", nargs="*", help="give none to admit all")
    dashboard.add_argument("--statuses", nargs="*", help="give none to admit all")
    dashboard.add_argument("--start", type=date.fromisoformat)
    dashboard.add_argument("--end", type=date.fromisoformat, default=date.today())
    dashboard.add_argument("--zip", help="the ZIP code to drill into")
    sql = command(_sql, lake, output)
    sql.add_argument("statement")
    sql.add_argument(
        "--param",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="binds :NAME",
    )
    plan = command(_plan, output)
    plan.add_argument("name", choices=PLANS, metavar="name")
    plan.add_argument("--data", required=True, help="the folder of input tables")
    command(_plans)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A job that fails raises, so that a scheduler sees a non-zero exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("civiclake").setLevel(logging.INFO)
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.run(arguments)
    except InvalidOptions as error:
        parser.error(str(error))
