"""Incremental loads from the feed into the archive and table, tracking progress with a cursor."""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.loads.lake import Lake
from civiclake.loads.merge import append_missing
from civiclake.loads.options import InvalidOptions, LoadOptions
from civiclake.loads.run_log import RunReport
from civiclake.session import create_local_df
from civiclake.sources.records import (
    drop_undated,
    parse_readable_records,
    with_partition_columns,
)
from civiclake.sources.window import Cursor, Feed, LoadWindow, load_order
from civiclake.storage.scratch import cached

log = logging.getLogger(__name__)

_EVENT_OUTCOME_SCHEMA = (
    "event_id bigint, mode string, run_time timestamp_ntz, window_start timestamp_ntz, "
    "records bigint, hit_limit boolean, cursor_after timestamp_ntz"
)


class Loader:
    """Runs loads from `feed` into `lake`.

    Each run archives the fetched records, appends those missing from the table, and only then saves
    the cursor. If a run fails, the error propagates and the next run retries the same work without
    creating duplicates. `resume` builds the next load window from the saved cursor.
    """

    def __init__(
        self,
        feed: Feed,
        lake: Lake,
        resume: Callable[[Cursor, datetime], LoadWindow] = LoadWindow.from_next_record,
    ):
        self._feed = feed
        self._lake = lake
        self._resume = resume

    def run(self, now: datetime, options: LoadOptions = LoadOptions()) -> RunReport:
        """Run an initial load if forced or if no cursor exists; otherwise run an incremental load."""
        run_time = options.run_time(now)
        cursor = None if options.force_initial_load else self._lake.runs.cursor()
        if cursor is None:
            window = LoadWindow.lookback(options.initial_lookback_days, run_time)
            return self._load("initial", window, now, options.max_records)
        return self._load(
            "incremental", self._resume(cursor, run_time), now, options.max_records
        )

    def backfill(self, now: datetime, lookback_days: int) -> RunReport:
        """Reload the full lookback window to pick up older and late-arriving requests.

        A cursor earlier than the window is not advanced, because the records in the gap have not been loaded yet.
        """
        window = LoadWindow.lookback(
            lookback_days,
            LoadOptions(initial_lookback_days=lookback_days).run_time(now),
        )
        cursor = self._lake.runs.cursor()
        return self._load(
            "initial",
            window,
            now,
            None,
            cursor if cursor and cursor.created_date < window.start else None,
        )

    def catch_up(
        self, now: datetime, options: LoadOptions = LoadOptions()
    ) -> list[RunReport]:
        """Run loads repeatedly from the saved cursor until one fetches fewer records than the limit."""
        reports = [self.run(now, options)]
        while reports[-1].hit_limit and reports[-1].records:
            reports.append(self.run(now, replace(options, force_initial_load=False)))
            if reports[-1].cursor == reports[-2].cursor:
                raise RuntimeError(
                    f"the cap is too small to get past {reports[-1].cursor.created_date}"
                )
        return reports

    def run_events(self, events: DataFrame) -> DataFrame:
        """Run a load for each scheduler event (event_id, fired_at, event_json) in the order they fired.

        Returns one row per event. An event with invalid options gets mode "error" and changes nothing.
        """
        outcomes = []
        for event in events.orderBy("fired_at", "event_id").toLocalIterator():
            try:
                run = self.run(event.fired_at, LoadOptions.from_json(event.event_json))
            except InvalidOptions as error:
                log.error("Event %d was refused: %s", event.event_id, error)
                outcomes.append((event.event_id, "error", None, None, None, None, None))
            else:
                run_stats = (
                    run.run_time,
                    run.window_start,
                    run.records,
                    run.hit_limit,
                    run.cursor.created_date,
                )
                outcomes.append((event.event_id, run.mode, *run_stats))
        return create_local_df(self._lake.spark, outcomes, _EVENT_OUTCOME_SCHEMA)

    def _load(
        self,
        mode: str,
        window: LoadWindow,
        now: datetime,
        limit: int | None,
        cursor_override: Cursor | None = None,
    ) -> RunReport:
        run_time = window.end
        try:
            self._lake.table.open()
            record_count, cursor, batch = self._store(
                self._feed.take(window, now, limit), run_time
            )
            hit_limit = limit is not None and record_count >= limit
            report = RunReport(
                mode,
                run_time,
                window.start,
                record_count,
                hit_limit,
                cursor_override or cursor,
                batch,
            )
            self._lake.runs.record(report)
        except Exception as error:
            log.error(
                "The %s load up to %s failed and left the cursor unchanged: %s",
                mode,
                run_time,
                error,
            )
            raise

        log.info(
            "The %s load took %d records created from %s to %s",
            mode,
            record_count,
            window.start,
            run_time,
        )
        if hit_limit:
            log.warning(
                "The load reached its cap of %d records; more may be waiting", limit
            )
        return report

    def _store(
        self, records: DataFrame, run_time: datetime
    ) -> tuple[int, Cursor, str | None]:
        """Archive and append the records. Return the record count, next cursor and archive batch name."""
        with cached(with_partition_columns(parse_readable_records(records))) as rows:
            position = F.when(
                F.col("created_date").isNotNull(), F.struct(*load_order())
            )
            record_count, last = rows.agg(F.count("*"), F.max(position)).first()
            batch = (
                self._lake.archive.write(rows, run_time.date())
                if record_count
                else None
            )
            if last is None:
                return record_count, Cursor(run_time), batch
            append_missing(self._lake.table, drop_undated(rows))
        return (
            record_count,
            Cursor(last.created_date, last.unique_key, last.record_id),
            batch,
        )
