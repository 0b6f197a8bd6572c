"""Shared streaming components: the input reader, the base job class and an upsert table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoutline.operators.ordering import first_per_group
from scoutline.schemas import INPUT_SCHEMAS
from scoutline.session import settings
from scoutline.sources.scratch import temporarily_stored
from scoutline.sources.table import Table

BYTES_PER_BATCH = 8 << 30
BATCHES_PER_COMPACTION = 100

BatchHandler = Callable[[DataFrame, int], None]

# Late rows must not be dropped, so state never expires. Keep it on disk in RocksDB unless the session overrides this.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_input_stream(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of the input table ``name``."""
    options = {
        "maxBytesPerTrigger": bytes_per_batch,
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name]).options(**options).parquet(folder)
    )


class StreamJob:
    """Base class for streaming jobs. The checkpoint and output tables share a directory so they stay in sync.

    Without an ``interval``, a run processes all available data and blocks until it is written. With one, such
    as ``"1 minute"``, it returns the running query. ``state_partitions`` cannot change after the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._interval = interval
        self._state_partitions = state_partitions

    def _start(
        self, stream_df: DataFrame, batch_handler: BatchHandler
    ) -> StreamingQuery:
        """Materialise each micro-batch in scratch space and pass it to ``batch_handler``, which must be idempotent.

        State is committed only when the batch is fully evaluated, even if a replay has nothing to write.
        Materialising also gives Spark the batch size, so a small batch can join a large table without shuffling it.
        """

        def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
            with temporarily_stored(batch_df, "batch", self.spark) as materialized_df:
                batch_handler(materialized_df, batch_id)

        return self._start_unbuffered(stream_df, materialize_and_process)

    def _start_unbuffered(
        self, stream_df: DataFrame, batch_handler: BatchHandler
    ) -> StreamingQuery:
        config = {
            key: value
            for key, value in _STATE_STORE_CONFIG.items()
            if self.spark.conf.get(key, None) is None
        }
        if self._state_partitions:
            config["spark.sql.shuffle.partitions"] = str(self._state_partitions)
        writer = stream_df.writeStream.outputMode("update").foreachBatch(batch_handler)
        writer = (
            writer.trigger(processingTime=self._interval)
            if self._interval
            else writer.trigger(availableNow=True)
        )
        with settings(self.spark, config):
            query = writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()
        if not self._interval:
            query.awaitTermination()
        return query


class UpsertTable:
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    Each batch appends its changed rows tagged with the batch ID, and ``read`` returns the latest row per key.
    Periodic compaction removes superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str],
    ):
        self.versions = Table(spark, path, f"{schema}, batch_id bigint", partition_by)
        self._keys = keys

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        self.versions.append_once(
            updates_df.withColumn("batch_id", F.lit(batch_id)), "batch", batch_id
        )
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self.versions.replace_all(self._newest(self.versions.read()))

    def read(self) -> DataFrame:
        return self._newest(self.versions.read_or_empty()).drop("batch_id")

    def read_matching(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the latest rows matching ``keys_df`` on a subset of the key, filtering before deduplication."""
        return self._newest(self.versions.rows_matching(keys_df, keys)).drop("batch_id")

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return first_per_group(versions_df, self._keys, [F.desc("batch_id")])
