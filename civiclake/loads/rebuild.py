"""Rebuild the request table from archived data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.strict_json import array_objects
from civiclake.loads.columns import backfill_columns
from civiclake.loads.lake import Lake
from civiclake.loads.merge import append_missing, deduplicate_requests
from civiclake.operators.joins import salted_join
from civiclake.schema import COLUMNS
from civiclake.sources.records import (
    drop_undated,
    normalize,
    with_parsed_fields,
    with_partition_columns,
)
from civiclake.storage.request_table import RequestTable
from civiclake.storage.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RebuildReport:
    """Counts of the records read and the data quality issues found during a rebuild."""

    records: int
    undated_records: int
    unreadable_files: int
    files_without_run_date: int


@dataclass(frozen=True)
class ReplayReport:
    """The archived batches that a replay skipped because they belong to no completed run."""

    skipped_batches: list[str]


def rebuild_from_array_files(files: DataFrame, lake: Lake) -> RebuildReport:
    """Load JSON array files (file_id, run_date, body), keeping the first occurrence of each request.

    A file that is not a well-formed array yields no records and is quarantined in full.
    Files without a run date are counted in the report and ordered last for deduplication.
    """
    arrays = files.withColumn(
        "objects", F.explode(F.array(array_objects(F.col("body"))))
    )
    items = arrays.select(
        "file_id",
        "run_date",
        F.when(F.isnull("objects"), F.col("body")).alias("body"),
        F.posexplode_outer("objects").alias("item_no", "payload"),
    )
    parsed = materialize(
        with_partition_columns(with_parsed_fields(items)).drop("payload"),
        "archived-records",
    )

    unreadable = F.col("body").isNotNull()
    undated = F.col("readable") & F.isnull("created_date")
    no_run_date = F.isnull("run_date") & (F.zeroifnull("item_no") == 0)
    record_count, *issue_counts = parsed.agg(
        *map(F.count_if, ("readable", undated, unreadable, no_run_date))
    ).first()
    report = RebuildReport(record_count, *issue_counts)
    log.log(logging.WARNING if any(issue_counts) else logging.INFO, "%s", report)

    lake.quarantine(
        parsed.where(unreadable).select("file_id", "run_date", "body"), "files"
    )
    order = [F.isnull("run_date"), "run_date", "file_id", "item_no"]
    append_missing(lake.table, deduplicate_requests(drop_undated(parsed), order))
    return report


def read_committed_records(lake: Lake) -> DataFrame:
    """Read the archived records of completed runs, with run_no and mode. Batches from incomplete runs are excluded."""
    return lake.archive.read().join(
        lake.runs.read().select("batch", "run_no", "mode"), "batch"
    )


def replay_archive(lake: Lake, target: RequestTable) -> ReplayReport:
    """Replay the lake's completed runs into the empty `target`, using only the archive and run log.

    Runs are replayed in bulk rather than sequentially. Each request takes its row from its last upsert
    or, if never upserted, from the first run that loaded it. Loads in "checked" mode contribute all of
    their rows that no later upsert replaced. Columns added to the lake's table are also added to
    `target` and backfilled from the same records.
    """
    if not target.open().read().isEmpty():
        raise ValueError(f"{target.name} already has rows; replay into a new lake")
    rows = materialize(
        drop_undated(normalize(read_committed_records(lake))).select(
            *COLUMNS, "run_no", "mode"
        ),
        "replayed",
    )
    is_upsert = F.col("mode") == "upsert"
    is_checked = F.col("mode") == "checked"
    precedence = F.when(is_upsert, -F.col("run_no")).otherwise(F.col("run_no"))
    deduplicated = deduplicate_requests(rows, [precedence, "location"]).where(
        ~is_checked
    )

    upserts = (
        rows.where(is_upsert)
        .groupBy("unique_key")
        .agg(F.max("run_no").alias("replaced_in"))
    )
    checked = salted_join(
        rows.where(is_checked), upserts, ["unique_key"], "_metadata.row_index", "left"
    )
    retained_checked = checked.where(
        F.col("run_no") > F.zeroifnull("replaced_in")
    ).drop("replaced_in")
    target.append(deduplicated.unionByName(retained_checked).select(*COLUMNS))
    if added := lake.table.added_columns():
        backfill_columns(target, read_committed_records(lake), added)

    skipped = (
        lake.archive.read()
        .select("batch")
        .distinct()
        .subtract(lake.runs.read().select("batch"))
    )
    report = ReplayReport(sorted(row.batch for row in skipped.collect()))
    log.log(logging.WARNING if report.skipped_batches else logging.INFO, "%s", report)
    return report


def count_differences(source: RequestTable, target: RequestTable) -> tuple[int, int]:
    """Count missing and extra rows in `target` relative to `source`, including duplicates. Warn on any mismatch."""
    signed = [
        table.open().read().select(*COLUMNS, F.lit(sign).alias("sign"))
        for table, sign in ((source, 1), (target, -1))
    ]
    count_diffs = (
        signed[0].union(signed[1]).groupBy(*COLUMNS).agg(F.sum("sign").alias("balance"))
    )
    totals = (
        F.zeroifnull(F.sum(F.greatest(F.col("balance") * sign, F.lit(0))))
        for sign in (1, -1)
    )
    missing, extra = count_diffs.agg(*totals).first()
    level = logging.WARNING if missing or extra else logging.INFO
    log.log(
        level,
        "Against %s, %s lacks %d rows and has %d others",
        source.name,
        target.name,
        missing,
        extra,
    )
    return missing, extra
