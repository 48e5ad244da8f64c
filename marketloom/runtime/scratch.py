"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from marketloom.runtime.filesystem import TempDirectory
from marketloom.runtime.session import changed_setting

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_stage_dirs: WeakKeyDictionary[DataFrame, TempDirectory] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared scratch directory, which is deleted when the application exits."""
    return f"{_get_session_dir(spark, get_checkpoint_dir(spark))}/{name}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back, so it is computed only once.

    This truncates the lineage and gives downstream steps column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    stage_dir = TempDirectory(
        spark, _get_session_dir(spark, get_checkpoint_dir(spark)), "stage"
    )
    materialized_df = _write_and_read_back(rows, f"{stage_dir.path}/rows")
    _stage_dirs[materialized_df] = stage_dir
    return materialized_df


def release_materialized(df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by :func:`materialize`. No-op for any other DataFrame."""
    if stage_dir := _stage_dirs.pop(df, None):
        stage_dir.delete()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files as soon as each action in the block finishes.

    Use for steps that write out their results, so only one step's shuffle files are on disk at a time.
    """
    return changed_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


@contextmanager
def safety_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but for a block that destroys the source data. The backup is kept on failure."""
    backup_dir = TempDirectory(
        rows.sparkSession, get_checkpoint_dir(rows.sparkSession), "marketloom-safety"
    )
    backup_dir.delete_at_exit()
    backup_df = _write_and_read_back(rows, f"{backup_dir.path}/rows")
    backup_dir.keep()
    try:
        yield backup_df
    except Exception as error:
        error.add_note(
            f"the rows that were to be stored are kept in {backup_dir.path}/rows"
        )
        raise
    backup_dir.delete_at_exit()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _get_session_dir(spark: SparkSession, parent: str) -> str:
    session_dir = TempDirectory(spark, parent, "marketloom")
    session_dir.delete_at_exit()
    return session_dir.path
