"""The request table: Snappy Parquet, partitioned by year and month and registered in the catalog."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.schema import COLUMNS, FIELDS, PARTITION_COLUMNS, REQUEST_SCHEMA
from civiclake.storage.catalog import (
    create_database,
    create_external_table,
    quote_name,
    quote_string_literal,
)
from civiclake.storage.journal import Journal
from civiclake.storage.paths import ClusterPath, generate_unique_name

_PROCESSED_DIR = "processed"
_REWRITES_DIR = "state/rewrites"


class Month(NamedTuple):
    """One partition of the table."""

    year: str
    month: str

    @classmethod
    def of(cls, year: int | str, month: int | str) -> Month:
        """Create a Month with values zero-padded to match the partition directory names."""
        if not 1 <= int(month) <= 12:
            raise ValueError(f"there is no month {month}")
        return cls(f"{int(year):04d}", f"{int(month):02d}")

    @property
    def folder(self) -> str:
        return f"year={self.year}/month={self.month}"

    @property
    def clause(self) -> str:
        return f"PARTITION (year={quote_string_literal(self.year)}, month={quote_string_literal(self.month)})"


def collect_months(rows: DataFrame) -> list[Month]:
    """Collect the distinct partitions in `rows` to the driver. The result is bounded at one per calendar month."""
    return sorted(
        Month(*row) for row in rows.select(*PARTITION_COLUMNS).distinct().collect()
    )


def in_months(months: Iterable[Month]) -> Column:
    """Return a predicate matching `months` that Spark can use for partition pruning."""
    return F.concat_ws("/", *PARTITION_COLUMNS).isin(
        ["/".join(month) for month in months]
    )


def arranged_by_month(rows: DataFrame) -> DataFrame:
    """Rebalance and sort rows so a write produces few, time-ordered files. Spark splits large months across tasks."""
    return rows.hint("rebalance", *PARTITION_COLUMNS).sortWithinPartitions(
        *PARTITION_COLUMNS, "created_date"
    )


def write_partitioned(rows: DataFrame, path: str) -> None:
    """Append rows to year=YYYY/month=MM partitions without enforcing the schema or updating the catalog."""
    arranged_by_month(rows).write.parquet(
        path, mode="append", partitionBy=PARTITION_COLUMNS, compression="snappy"
    )


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read request files by column name. Missing columns are null and columns outside the schema are ignored.

    If `path` is the data directory of a `RequestTable`, rewritten partitions are read from their current locations.
    """
    root, _, name = str(ClusterPath(spark, path)).rpartition("/")
    rewritten = (
        _find_rewritten_months(spark, root, Journal(spark, f"{root}/{_REWRITES_DIR}"))
        if name == _PROCESSED_DIR
        else {}
    )
    if not rewritten:
        return spark.read.schema(REQUEST_SCHEMA).parquet(path)
    current_paths = sorted(
        (_list_month_folders(ClusterPath(spark, path)) | rewritten).values()
    )
    paths_by_base = groupby(
        current_paths, lambda partition_path: partition_path.rsplit("/", 2)[0]
    )
    dfs = [
        spark.read.schema(REQUEST_SCHEMA).option("basePath", base).parquet(*paths)
        for base, paths in paths_by_base
    ]
    return reduce(DataFrame.union, dfs)


def _find_rewritten_months(
    spark: SparkSession, root: str, journal: Journal
) -> dict[Month, str]:
    """Return the current location of each partition stored outside `processed`.

    A recorded location that no longer exists means the partition has already been moved back.
    """
    entry = journal.latest() or {"folders": []}
    locations = {
        Month(year, month): f"{root}/{path}" for year, month, path in entry["folders"]
    }
    if not entry.get("settling"):
        return locations
    return {
        month: path
        for month, path in locations.items()
        if ClusterPath(spark, path).exists()
    }


def _list_month_folders(parent: ClusterPath) -> dict[Month, str]:
    def parse_value(dir_name: str) -> str:
        return unquote(dir_name.partition("=")[2])

    root = str(parent)
    dir_names = [
        (year, month) for year in parent.names() for month in (parent / year).names()
    ]
    return {
        Month(parse_value(year), parse_value(month)): f"{root}/{year}/{month}"
        for year, month in dir_names
    }


class RequestTable:
    """The external table `<database>.service_requests`, kept under `root`, for one writer at a time.

    Months start out in `root/processed`. A job that changes stored rows writes the months it
    touches to a new folder in `root/rewrites`, notes that in a journal, and points the catalog
    there. Nothing is overwritten, so a job may stop anywhere and running queries keep their files.
    `settle` brings such months back to `processed`, for tools that read that folder directly.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = str(ClusterPath(spark, root))
        self.folder = f"{self.root}/{_PROCESSED_DIR}"
        self.database = database
        self.name = f"{database}.service_requests"
        self._sql_name = quote_name(self.name)
        self._appends = Journal(spark, f"{self.root}/state/appends")
        self._rewrites = Journal(spark, f"{self.root}/{_REWRITES_DIR}")
        self._columns = Journal(spark, f"{self.root}/state/columns")
        self._catalog_version: int | None = None

    def declare(self) -> None:
        """Create the database and table if they do not exist, without registering any partitions."""
        create_database(self.spark, self.database, self.root)
        ClusterPath(self.spark, self.folder).make_folder()
        create_external_table(
            self.spark, self.name, REQUEST_SCHEMA, self.folder, PARTITION_COLUMNS
        )
        for name in self.added_columns():
            if name not in self.read().columns:
                self._alter(f"ADD COLUMNS ({quote_name(name)} string)")

    def add_columns(self, names: Sequence[str]) -> None:
        """Add string columns to the schema, skipping any already added. They read as null from files that lack them."""
        if invalid_names := [
            name
            for name in names
            if name in COLUMNS or not re.fullmatch("[a-z][a-z0-9_]*", name)
        ]:
            raise ValueError(f"these are no names for new columns: {invalid_names}")
        existing_names = self.added_columns()
        if not set(names) <= set(existing_names):
            self._columns.append(
                {"added": list(dict.fromkeys([*existing_names, *names]))}
            )
        self.open()

    def added_columns(self) -> list[str]:
        """Return the string columns added to the base schema, in the order they were added."""
        return (self._columns.latest() or {"added": []})["added"]

    def discover_partitions(self) -> None:
        """Register every partition found in storage, including those left by an interrupted job."""
        self.spark.catalog.recoverPartitions(self._sql_name)
        self._relocate(self._settled() | self._rewritten())
        self.spark.catalog.refreshTable(self._sql_name)

    def add_partition(
        self, year: int | str, month: int | str, location: str | None = None
    ) -> None:
        """Register a single partition if it is not already registered."""
        partition = Month.of(year, month)
        location = (
            location
            or self._rewritten().get(partition)
            or f"{self.folder}/{partition.folder}"
        )
        self._alter(
            f"ADD IF NOT EXISTS {partition.clause} LOCATION {quote_string_literal(location)}"
        )

    def open(self) -> RequestTable:
        """Sync the catalog with the stored files. This is a no-op if the catalog is known to be up to date."""
        version = self.version()
        if version != self._catalog_version:
            self.declare()
            self.discover_partitions()
            self._catalog_version = version
        return self

    def version(self) -> int:
        """Return the table version, which increases with every committed write from any application."""
        return self._appends.length() + self._rewrites.length() + self._columns.length()

    def partitions(self) -> DataFrame:
        """Return the partitions registered in the catalog as year, month and partition_name."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self._sql_name}").toDF(
            "partition_name"
        )
        partition_spec = F.str_to_map("partition_name", F.lit("/"), F.lit("="))
        return partitions_df.select(
            *(partition_spec[name].alias(name) for name in PARTITION_COLUMNS),
            "partition_name",
        )

    def months(self) -> list[Month]:
        """Return the registered partitions as `Month` values."""
        return [
            Month(unquote(row.year), unquote(row.month))
            for row in self.partitions().collect()
        ]

    def read(self) -> DataFrame:
        """Read the rows of all registered partitions."""
        return self.spark.table(self._sql_name)

    def contents(self) -> DataFrame:
        """Return per-partition statistics: row_count, distinct_keys, first_created and last_created."""
        by_partition = self.read().groupBy(*PARTITION_COLUMNS)
        return by_partition.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("unique_key").alias("distinct_keys"),
            F.min("created_date").alias("first_created"),
            F.max("created_date").alias("last_created"),
        )

    def file_names(self) -> set[str]:
        """Return the data file names. Names are never reused across writes."""
        return {path.rpartition("/")[2] for path in self.read().inputFiles()}

    def read_added_since(self, file_names: set[str]) -> DataFrame:
        """Read the rows appended since the `file_names` snapshot, without opening older files.

        Only valid if no partition has been rewritten since the snapshot.
        """
        return self.read().where(
            F.col("_metadata.file_name").isin(sorted(self.file_names() - file_names))
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to their partitions' current locations and register any new partitions."""
        with self._writing():
            arranged_by_month(self._as_declared(rows)).write.insertInto(self._sql_name)
            self._appends.append({})

    def replace_months(self, months: list[Month], rows: DataFrame) -> None:
        """Replace the contents of the `months` partitions with `rows`, written without repartitioning."""
        with self._writing():
            target_dir = ClusterPath(
                self.spark, f"{self.root}/rewrites/{generate_unique_name()}"
            )
            self._as_declared(rows).write.parquet(
                str(target_dir), partitionBy=PARTITION_COLUMNS, compression="snappy"
            )
            new_locations = _list_month_folders(target_dir)
            for empty_month in set(months) - set(new_locations):
                (target_dir / empty_month.folder).make_folder()
                new_locations[empty_month] = str(target_dir / empty_month.folder)
            self._note_rewritten(self._rewritten() | new_locations)
            self._relocate(new_locations)

    def settle(self) -> None:
        """Move each rewritten partition back to its default location in `processed`.

        The replaced files are retained in `root/superseded`. Each step is a single rename, after which
        `open` and `read_partitioned` see every row exactly once. Queries that are already running may
        fail, so call this between jobs, and only on a file system with atomic directory renames.
        """
        rewritten = self._rewritten()
        if not rewritten:
            return
        with self._writing():
            self._note_rewritten(rewritten, settling=True)
            superseded_dir = ClusterPath(
                self.spark, f"{self.root}/superseded/{generate_unique_name()}"
            )
            for path in rewritten.values():
                default_path = ClusterPath(self.spark, self._home_of(path))
                if default_path.exists():
                    default_path.move_to(
                        superseded_dir
                        / str(default_path).removeprefix(f"{self.folder}/")
                    )
                ClusterPath(self.spark, path).move_to(default_path)
            self._note_rewritten({})
            self.discover_partitions()

    def superseded_folders(self) -> list[str]:
        """List obsolete partition directories, which the operator's retention policy can expire between jobs."""
        default_paths = _list_month_folders(ClusterPath(self.spark, self.folder))
        base_dirs = [
            ClusterPath(self.spark, f"{self.root}/{base}")
            for base in ("rewrites", "superseded")
        ]
        listings = [
            default_paths,
            *(
                _list_month_folders(base / name)
                for base in base_dirs
                for name in base.names()
            ),
        ]
        current_paths = default_paths | self._rewritten()
        return sorted(
            path
            for paths in listings
            for month, path in paths.items()
            if path != current_paths.get(month)
        )

    @contextmanager
    def _writing(self) -> Iterator[None]:
        """Wrap a write so that a failure leaves the catalog marked as stale until the table is reopened."""
        self.open()
        self._catalog_version = None
        yield
        # Streaming queries write through a cloned session, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self._sql_name)
        self._catalog_version = self.version()

    def _as_declared(self, rows: DataFrame) -> DataFrame:
        null_string = F.lit(None).cast("string")
        extra_columns = (
            name if name in rows.columns else null_string.alias(name)
            for name in self.added_columns()
        )
        return rows.select(*FIELDS, *extra_columns, *PARTITION_COLUMNS)

    def _home_of(self, partition_path: str) -> str:
        return "/".join([self.folder, *partition_path.split("/")[-2:]])

    def _rewritten(self) -> dict[Month, str]:
        return _find_rewritten_months(self.spark, self.root, self._rewrites)

    def _settled(self) -> dict[Month, str]:
        """Return the default location of every partition ever rewritten, as a stale catalog may point elsewhere."""
        default_paths = (self._rewrites.latest() or {}).get("homes", [])
        return {
            Month(year, month): f"{self.root}/{path}"
            for year, month, path in default_paths
        }

    def _note_rewritten(
        self, locations: dict[Month, str], settling: bool = False
    ) -> None:
        """Record partition locations in the journal, relative to the root so that the lake can be moved or copied."""

        def relativize(paths: dict[Month, str]) -> list[list[str]]:
            return [
                [*month, path.removeprefix(f"{self.root}/")]
                for month, path in paths.items()
            ]

        defaults = self._settled() | {
            month: self._home_of(path) for month, path in locations.items()
        }
        self._rewrites.append(
            {
                "folders": relativize(locations),
                "homes": relativize(defaults),
                "settling": settling,
            }
        )

    def _relocate(self, locations: dict[Month, str]) -> None:
        registered_months = self.months() if locations else []
        for month, path in locations.items():
            alter_clause = (
                f"{month.clause} SET"
                if month in registered_months
                else f"ADD {month.clause}"
            )
            self._alter(f"{alter_clause} LOCATION {quote_string_literal(path)}")

    def _alter(self, alter_clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._sql_name} {alter_clause}")
