"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written there as tables, so they survive executor loss.
"""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from seqforge.errors import StorageError
from seqforge.session import default_settings
from seqforge.sources import files
from seqforge.sources.tables import SMALL_ROW_GROUP_OPTIONS, write_table

CHECKPOINT_KEY = "spark.checkpoint.dir"

_WORKSPACE_KEY = "spark.seqforge.workspace"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_LOCAL_FOLDER_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    Falls back to a temporary folder in local mode. On a cluster the setting is required, because
    each executor would otherwise write to its own local disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        with _LOCAL_FOLDER_LOCK:
            return f"file://{_get_local_temp_folder().name}"
    raise StorageError(
        f"Set {CHECKPOINT_KEY} to a folder that all executors can reach."
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for intermediate results that back a returned DataFrame.

    The path is under the active `job_workspace`, if any, and otherwise under this application's
    subfolder of the shared folder.
    """
    app_folder = (
        f"{get_shared_folder(spark)}/seqforge-{spark.sparkContext.applicationId}"
    )
    return f"{spark.conf.get(_WORKSPACE_KEY, app_folder)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder and delete it on exit."""
    folder = new_scratch_path(spark, label)
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def job_workspace(spark: SparkSession) -> Iterator[None]:
    """Store intermediate tables in a single temporary folder that is deleted on exit.

    DataFrames that read those tables must be consumed inside the `with` block.
    """
    with temporary_folder(spark, "job") as folder:
        with default_settings(spark, {_WORKSPACE_KEY: folder}):
            yield


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each query's shuffle files are deleted when it finishes.

    Spark otherwise retains them until the query is garbage collected on the driver.
    """
    return default_settings(spark, _SHUFFLE_CLEANUP_CONF)


def materialize(df: DataFrame, label: str, dictionaries: bool = True) -> DataFrame:
    """Write `df` to scratch space and truncate its lineage, so several branches can reuse it.

    Upstream shuffle files are deleted as soon as the write completes. Pass `dictionaries=False`
    to write hash columns faster: Parquet would otherwise attempt dictionary encoding and fall back
    in every row group.
    """
    spark = df.sparkSession
    options = SMALL_ROW_GROUP_OPTIONS | (
        {} if dictionaries else {"parquet.enable.dictionary": "false"}
    )
    with shuffle_cleanup(spark):
        return write_table(df, new_scratch_path(spark, label), **options)


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="seqforge-", ignore_cleanup_errors=True)
