"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from civiclake.session import temporary_settings
from civiclake.storage.paths import ClusterPath, OwnedFolder

_application_folders: dict[tuple[str, str], str] = {}
_intermediate_tables: ContextVar[list[OwnedFolder]] = ContextVar("intermediate_tables")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def allocate_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path that all executors can access for the lifetime of the application."""
    return str(_allocate_owned_folder(spark, label))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    The result has no lineage and survives executor loss. Spark also knows its actual size, so it
    is broadcast in a join only if it is under `spark.sql.autoBroadcastJoinThreshold`.
    """
    scratch_dir = _allocate_owned_folder(rows.sparkSession, label)
    _intermediate_tables.get([]).append(scratch_dir)
    rows.write.parquet(str(scratch_dir), compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(str(scratch_dir))


def materialize_result(job: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of `job`, then delete the intermediate tables it materialized."""
    intermediate_dirs: list[OwnedFolder] = []
    token = _intermediate_tables.set(intermediate_dirs)
    try:
        df = job()
    finally:
        _intermediate_tables.reset(token)
    result_df = materialize(df, label)
    for scratch_dir in intermediate_dirs:
        scratch_dir.remove()
    return result_df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Unlike `materialize`, this preserves row order but stores an uncompressed copy."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(allocate_scratch_path(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed from lineage."""
    # Allow partition coalescing, or a small batch keeps the partition count sized for the largest shuffle.
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _allocate_owned_folder(spark: SparkSession, label: str) -> OwnedFolder:
    root = get_checkpoint_root(spark)
    app_key = (spark.sparkContext.applicationId, root)
    if app_key not in _application_folders:
        _application_folders[app_key] = str(
            ClusterPath(spark, root).make_temporary_folder("civiclake")
        )
    return OwnedFolder(spark, _application_folders[app_key], label)
