"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from recoup.runtime.files import Folder
from recoup.runtime.session import PREFERRED_SETTINGS

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Delete shuffle files as soon as a query finishes instead of waiting for garbage collection.
WORKING_SETTINGS = PREFERRED_SETTINGS | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    If none is set, a local session falls back to a temporary directory; any other session raises.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="recoup-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. It is not cleaned up automatically."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, preserving partitioning and ordering."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss, truncates lineage, lets each reader prune
    columns and gives the optimizer accurate size statistics. It is deleted on application exit.
    """
    return _materialize_to_folder(
        _open_shared_folder(rows.sparkSession).subfolder_until_exit("scratch"), rows
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on context exit. Suited to long-running jobs."""
    with _open_shared_folder(rows.sparkSession).temporary_subfolder(
        "scratch"
    ) as scratch_dir:
        yield _materialize_to_folder(scratch_dir, rows)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose tables are all deleted on context exit.

    ``WORKING_SETTINGS`` apply within the context, without overriding explicitly set values.
    """
    with ExitStack() as stack:
        for key, value in WORKING_SETTINGS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield lambda rows: stack.enter_context(materialized(rows))


def _open_shared_folder(spark: SparkSession) -> Folder:
    return Folder(spark, get_shared_folder(spark))


def _materialize_to_folder(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
