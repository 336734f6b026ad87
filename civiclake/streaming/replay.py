"""Replays historical data through a streaming job to backfill its tables and state."""

import math
import re
from itertools import pairwise

from pyspark.sql import DataFrame

from civiclake.storage.paths import ClusterPath
from civiclake.streaming.job import FILES_PER_BATCH, StreamJob

_MAX_ROWS_PER_FILE = 500_000
_ROWS_PER_STATE_PARTITION = 50_000


def replay(df: DataFrame, job: StreamJob, base_dir: str, min_batches: int = 3) -> None:
    """Write `df` to `base_dir`/inbox in row order and process it with `job` one batch at a time.

    The job stops after each batch and resumes from `base_dir`/checkpoint, as it would under a
    scheduler. It can then be restarted with the same two directories to process live files.
    """
    spark = df.sparkSession
    input_dir = ClusterPath(spark, f"{base_dir}/inbox")
    staging_dir = ClusterPath(spark, base_dir).make_temporary_folder("waiting")

    row_count = df.count()
    rows_per_file = min(_MAX_ROWS_PER_FILE, math.ceil(row_count / min_batches))
    df.select(*job.schema.names).write.option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(str(staging_dir), mode="append")
    files = sorted(staging_dir.names(), key=_parse_file_numbers)
    num_batches = min(
        len(files), max(min_batches, math.ceil(len(files) / FILES_PER_BATCH))
    )
    # Adaptive query execution cannot coalesce state partitions, and each one writes files in every batch.
    max_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_STATE_PARTITION
    )
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), max_partitions
    )

    for start, end in pairwise(
        len(files) * i // num_batches for i in range(num_batches + 1)
    ):
        for name in files[start:end]:
            (staging_dir / name).move_to(input_dir / name)
        job.start(
            str(input_dir),
            f"{base_dir}/checkpoint",
            end - start,
            state_partitions=num_partitions,
        ).awaitTermination()


def _parse_file_numbers(name: str) -> list[int]:
    """Return the numbers in a part file name, for use as a sort key.

    Spark numbers the files of a write by task and then by sequence within the task, which matches row order.
    """
    return [int(digits) for digits in re.findall(r"\d+", name)]
