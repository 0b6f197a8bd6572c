"""Recommended Spark configuration and SparkSession helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

TUNING_CONFIG = {
    # These tables are far larger in memory than on disk, so file size estimates would trigger oversized broadcasts.
    "spark.sql.sources.fileCompressionFactor": "30",
    # Events compress about 15:1 and are expensive to process per byte, so even a small partition justifies a task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # One load generates more classes than the default codegen cache holds, so streams would recompile every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# A task that writes to more partitions than this falls back to sorting its remaining rows.
OPEN_FILES_PER_TASK = 32


def session_builder() -> SparkSession.Builder:
    """Return a builder configured with ``TUNING_CONFIG``. These settings do not affect results."""
    return SparkSession.builder.appName("scoutline").config(map=TUNING_CONFIG)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys when parsing variants. They are legal JSON, but Spark requires a session setting.

    This is the only setting the library does not restore, and it is applied only if the user has not set it.
    """
    config_key = "spark.sql.variant.allowDuplicateKeys"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "true")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers, so tasks write multiple table partitions without sorting first."""
    return settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK)}
    )


def run_together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
