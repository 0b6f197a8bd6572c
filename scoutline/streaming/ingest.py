"""Incrementally ingest and summarise log files with exactly-once semantics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.operators.mappings import get_first_valid_mappings
from scoutline.operators.quality import accepted_stats, summarise_logs
from scoutline.operators.rounds import aggregate_log_file_rounds
from scoutline.operators.skew import filter_by_keys, hint_shuffle_join
from scoutline.schemas import LOG_KEY, LOG_FIELDS, LOG_OUTCOME_SCHEMA, MAPPING_KEY
from scoutline.session import run_together, settings
from scoutline.sources.catalog import stats_table
from scoutline.sources.raw_zone import RawZone
from scoutline.sources.scratch import materialize, scratch_scope
from scoutline.sources.table import Table, empty_dataframe
from scoutline.streaming.base import StreamJob

FILES_PER_BATCH = 100_000


class LogIngest(StreamJob):
    """Loads new files from a raw zone into a stats table and records each file's status.

    The stream appends new file paths to the ``waiting`` table. Files that have a mapping are then read once
    and recorded in the ``ledger`` with their status. Unmapped or still-empty files remain in ``waiting``
    and are retried on every later run. Each run processes the available files and stops, so that the next one
    picks up fresh mappings.

    Each load is written to the ledger first, and its stats are copied from there. Both writes are idempotent, so
    the tables remain consistent no matter where a run is interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        files_per_batch: int = FILES_PER_BATCH,
        table_format: str = "parquet",
    ):
        super().__init__(spark, folder)
        self._files_per_batch = files_per_batch
        self.waiting = Table(
            spark, f"{folder}/waiting", f"{LOG_FIELDS}, path string, status string"
        )
        self.ledger = Table(
            spark,
            f"{folder}/ledger",
            f"{LOG_OUTCOME_SCHEMA}, load int",
            ["load"],
            rebalance=False,
        )
        self.stats = stats_table(spark, f"{folder}/game_stats", table_format)

    def run(
        self,
        raw_root: str,
        leagues: Sequence[str] | None = None,
        years: Sequence[int] | None = None,
    ) -> None:
        zone = RawZone(self.spark, raw_root, leagues, years)

        def register_files(new_files: DataFrame, batch_id: int) -> None:
            self.waiting.append_once(
                new_files.withColumn("status", F.lit("arrived")), "batch", batch_id
            )

        def discover_files() -> None:
            # Cap listing parallelism: Spark would run one task per new file, with a result far larger than the path.
            num_tasks = str(self.spark.sparkContext.defaultParallelism)
            with settings(
                self.spark,
                {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks},
            ):
                self._start_unbuffered(
                    zone.stream_log_paths(self._files_per_batch), register_files
                )

        def find_empty_files() -> DataFrame:
            return materialize(zone.log_files().filter("size_bytes = 0"), "empty")

        if last_load_id := max(self.ledger.versions("load"), default=0):
            self._record(empty_dataframe(self.spark, self.ledger.schema), last_load_id)
            self._publish(last_load_id)
        with scratch_scope(self.spark):
            records, empty_files, _ = run_together(
                self.spark, zone.mapping_records, find_empty_files, discover_files
            )
            pending_logs = self._open_logs(empty_files).join(
                hint_shuffle_join(get_first_valid_mappings(records)),
                MAPPING_KEY,
                "left",
            )
            self._load(zone, materialize(pending_logs, "open"), last_load_id + 1)

    def read(self) -> DataFrame:
        return self.stats.read_or_empty()

    def file_statuses(self) -> DataFrame:
        """Return each file's data quality status. Pending files are ``unmapped`` or provisionally ``malformed_log``."""
        processed_logs = self.ledger.read_or_empty().select(*LOG_KEY, "status")
        pending_logs = (
            self.waiting.read_or_empty()
            .groupBy(LOG_KEY)
            .agg(F.max("status").alias("status"))
        )
        return processed_logs.union(
            pending_logs.join(processed_logs, LOG_KEY, "left_anti")
        )

    def _open_logs(self, empty_files: DataFrame) -> DataFrame:
        """Return one path per log that is not yet in the ledger, including empty files, which the stream skips."""
        self.waiting.recover()
        empty_paths = empty_files.select(
            *LOG_KEY, "path", F.lit(True).alias("is_empty")
        )
        files = (
            self.waiting.read_or_empty()
            .select(*LOG_KEY, "path", F.lit(False).alias("is_empty"))
            .union(empty_paths)
        )
        paths = files.groupBy(*LOG_KEY, "path").agg(
            F.bool_or("is_empty").alias("is_empty")
        )
        logs = paths.groupBy(LOG_KEY).agg(
            F.min_by("path", F.struct("is_empty", "path")).alias("path")
        )
        return logs.join(
            hint_shuffle_join(
                filter_by_keys(
                    self.ledger.read_or_empty().select(LOG_KEY), files, *LOG_KEY
                )
            ),
            LOG_KEY,
            "left_anti",
        )

    def _load(self, zone: RawZone, logs: DataFrame, load_id: int) -> None:
        mapped_logs = logs.filter(F.isnotnull("file_pos"))
        if not mapped_logs.isEmpty():
            mappings = mapped_logs.drop("year", "path").dropDuplicates(MAPPING_KEY)
            log_texts = zone.log_texts(mapped_logs).filter("file_text <> ''")
            self._record(
                summarise_logs(aggregate_log_file_rounds(log_texts, mappings)), load_id
            )
        status = F.when(F.isnull("file_pos"), "unmapped").otherwise("malformed_log")
        unprocessed_logs = logs.join(
            hint_shuffle_join(self._loaded(load_id).select(LOG_KEY)),
            LOG_KEY,
            "left_anti",
        )
        pending_logs = unprocessed_logs.withColumn("status", status)
        run_together(
            self.spark,
            lambda: self._publish(load_id),
            lambda: self.waiting.replace_all(pending_logs),
        )

    def _record(self, summaries: DataFrame, load_id: int) -> None:
        """Append a load to the ledger, or complete the commit if a previous run was interrupted."""
        self.ledger.append_once(
            summaries.withColumn("load", F.lit(load_id)), "load", load_id
        )

    def _publish(self, load_id: int) -> None:
        if load_id in self.ledger.versions("load"):
            self.stats.append_once(
                accepted_stats(self._loaded(load_id)), "load", load_id
            )

    def _loaded(self, load_id: int) -> DataFrame:
        return self.ledger.read_or_empty().filter(F.col("load") == load_id)
