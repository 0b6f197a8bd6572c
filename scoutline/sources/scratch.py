"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scoutline.sources.filesystem import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A thread-local property, which Spark propagates to the threads it starts.
_SCOPE_KEY = "scoutline.scratch.scope"
_application_folders: dict[tuple[str, str], str] = {}


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def application_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``; it goes when the application ends."""
    root = _shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        folder = ManagedFolder(spark, root, "scoutline")
        folder.remove_on_exit()
        _application_folders[key] = folder.path
    return _application_folders[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the current ``scratch_scope``, falling back to the application's folder."""
    folder = spark.sparkContext.getLocalProperty(_SCOPE_KEY) or application_folder(
        spark
    )
    return f"{folder}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Final results must be written elsewhere."""
    folder = ManagedFolder(spark, application_folder(spark), "scope")
    outer_scope = spark.sparkContext.getLocalProperty(_SCOPE_KEY)
    spark.sparkContext.setLocalProperty(_SCOPE_KEY, folder.path)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_SCOPE_KEY, outer_scope)
        folder.remove()


def write_and_reopen(
    rows: DataFrame, path: str, spark: SparkSession | None = None
) -> DataFrame:
    rows.write.parquet(path)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return a DataFrame that reads it.

    Unlike a cache, the table survives executor loss, allows column pruning for each reader and gives
    the planner accurate size statistics.
    """
    return write_and_reopen(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def temporarily_stored(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit so that long-running jobs do not accumulate tables.

    ``spark`` is the session to read with, since a stateful stream's session has adaptive query execution disabled.
    """
    folder = ManagedFolder(
        rows.sparkSession, application_folder(rows.sparkSession), label
    )
    try:
        yield write_and_reopen(rows, folder.path, spark)
    finally:
        folder.remove()
