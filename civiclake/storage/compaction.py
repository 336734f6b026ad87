"""Compact the small files that daily loads leave in each month partition into fewer, larger files."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.numbers import ceil_div
from civiclake.schema import PARTITION_COLUMNS
from civiclake.storage.request_table import Month, RequestTable, in_months
from civiclake.storage.scratch import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024


def count_data_files(table: RequestTable) -> DataFrame:
    """Return a snapshot of the data file count and total bytes per partition."""
    files_df = (
        table.read()
        .select(*PARTITION_COLUMNS, "_metadata.file_name", "_metadata.file_size")
        .distinct()
    )
    stats_df = files_df.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )
    return materialize(stats_df, "file-counts")


def compact(
    table: RequestTable,
    target_file_bytes: int = TARGET_FILE_BYTES,
    in_place: bool = False,
) -> DataFrame:
    """Compact each partition that has more files than its size requires, leaving the data unchanged.

    With `in_place`, the new files are moved to the default partition locations (see `RequestTable.settle`).
    Returns statistics for every partition, read after compaction: row_count, distinct_keys, first_created,
    last_created, files_before and files_after.
    """
    before_df = count_data_files(table.open())
    fragmented_df = before_df.withColumn(
        "needed", ceil_div(F.col("bytes"), target_file_bytes)
    ).where("needed < files")
    targets = {
        Month(row.year, row.month): row.needed for row in fragmented_df.collect()
    }
    if targets:
        df = (
            table.read()
            .where(in_months(targets))
            .repartitionById(sum(targets.values()), _assign_output_file(targets))
        )
        table.replace_months(
            list(targets), df.sortWithinPartitions(*PARTITION_COLUMNS, "created_date")
        )
    if in_place:
        table.settle()

    report = table.contents()
    for name, stats_df in (
        ("files_before", before_df),
        ("files_after", count_data_files(table)),
    ):
        report = report.join(
            stats_df.select(*PARTITION_COLUMNS, F.col("files").alias(name)),
            list(PARTITION_COLUMNS),
        )
    return report


def _assign_output_file(target_file_counts: dict[Month, int]) -> Column:
    """Return each row's output file index. Hashing the source file and row index also spreads duplicate rows."""
    month_keys = F.lit(["/".join(month) for month in target_file_counts])
    month = F.concat_ws("/", *PARTITION_COLUMNS)
    file_count = F.map_from_arrays(
        month_keys, F.lit(list(target_file_counts.values()))
    )[month]
    end_index = F.map_from_arrays(
        month_keys, F.lit(list(accumulate(target_file_counts.values())))
    )[month]
    return (
        end_index
        - 1
        - F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index"), file_count)
    ).cast("int")
