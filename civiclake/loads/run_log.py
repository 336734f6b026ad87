"""The log of completed loads. Its latest entry stores the current cursor."""

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.sources.window import Cursor
from civiclake.storage.journal import Journal

_ENTRY_SCHEMA = (
    "entry_no int, mode string, run_time timestamp_ntz, window_start timestamp_ntz, records bigint, "
    "hit_limit boolean, cursor struct<created_date timestamp_ntz>, batch string"
)


@dataclass(frozen=True)
class RunReport:
    """The result of one load. `records` counts all fetched records, new or not; `batch` is the archive batch name."""

    mode: str
    run_time: datetime
    window_start: datetime | None
    records: int
    hit_limit: bool
    cursor: Cursor | None
    batch: str | None


class RunLog:
    """A journal with one entry per completed run. Failed or interrupted runs are not recorded."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._journal = Journal(spark, path)

    def cursor(self) -> Cursor | None:
        """Return the cursor saved by the latest run, or None if there is none yet."""
        saved = (self._journal.latest() or {"cursor": None})["cursor"]
        if saved is None:
            return None
        return Cursor(
            datetime.fromisoformat(saved["created_date"]),
            saved["unique_key"],
            saved["record_id"],
        )

    def record(self, report: RunReport) -> None:
        self._journal.append(asdict(report))

    def read(self) -> DataFrame:
        """Return one row per run, with run_no starting at 1."""
        self._journal.folder.make_folder()
        entries = self._spark.read.json(
            str(self._journal.folder), _ENTRY_SCHEMA, mode="FAILFAST"
        )
        runs = entries.withColumn("cursor", entries["cursor.created_date"])
        return runs.withColumnsRenamed({"entry_no": "run_no", "cursor": "cursor_after"})
