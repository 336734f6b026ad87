"""Request status history, modeled as a Type 2 slowly changing dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.operators.ordering import build_validity_periods
from civiclake.sources.records import parse_readable_records
from civiclake.storage.keyed_table import KeyedTable
from civiclake.storage.scratch import cached


def status_periods(records: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Return one row per key and contiguous status period, with `extra_fields` from the period's first record."""
    parsed = parse_readable_records(
        records, ["unique_key", "status", *extra_fields]
    ).where(F.col("unique_key").isNotNull())
    # Sorting scans its input twice (once for sampling), so cache it to avoid parsing twice.
    with cached(parsed.drop("payload")) as versions:
        return build_validity_periods(
            versions,
            "unique_key",
            "status",
            time="published_at",
            tie_break="record_id",
            carried=extra_fields,
        )


def write_status_history(records: DataFrame, path: str) -> DataFrame:
    """Overwrite the history table at `path` with the result of `status_periods` and return its contents."""
    table = KeyedTable(records.sparkSession, path, ["unique_key", "version_no"])
    table.replace(
        status_periods(records).withColumn("is_current", F.isnull("valid_to"))
    )
    return table.read()
