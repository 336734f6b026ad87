"""Commit log that marks a job's output as committed once its data is written."""

import json
from typing import Any

from pyspark.sql import SparkSession

from civiclake.storage.paths import ClusterPath, generate_unique_name


class Journal:
    """Single-writer, append-only log of numbered JSON entries in a directory.

    Entries are written atomically and are immutable. An unreadable entry raises an error, so that
    corrupt state is not mistaken for a first run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = ClusterPath(spark, path)
        self._known_length = 0

    def length(self) -> int:
        """Return the latest entry number, or 0 if there are no entries. A non-empty journal is listed only once."""
        if self._known_length == 0:
            self._known_length = max(
                (int(name.removesuffix(".json")) for name in self.folder.names()),
                default=0,
            )
        while self._known_length and self._entry(self._known_length + 1).exists():
            self._known_length += 1
        return self._known_length

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, including its `entry_no`, or None if the journal is empty."""
        entry_no = self.length()
        return json.loads(self._entry(entry_no).read_text()) if entry_no else None

    def append(self, entry: dict[str, Any]) -> None:
        entry_no = self.length() + 1
        temp_path = self.folder / f"_draft-{generate_unique_name()}"
        temp_path.write_new_text(
            json.dumps(
                {**entry, "entry_no": entry_no}, default=lambda value: value.isoformat()
            )
        )
        temp_path.move_to(self._entry(entry_no))

    def _entry(self, entry_no: int) -> ClusterPath:
        return self.folder / f"{entry_no:010d}.json"
