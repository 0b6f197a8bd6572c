"""Incremental warehouse refresh, from upstream files to the serving table used for lookups::

    {folder}/raw                    synced master files and logs
    {folder}/ledger                 every processed log, with its status and summary
    {folder}/staging                stats of the accepted logs, appended on each refresh
    {folder}/serving/{name}         a compacted copy of the stats; immutable once published
    {folder}/published/{number}     one commit marker per completed refresh, containing its serving table's name
    {folder}/reports                the last refresh's rejected mappings and corrupt archives

A refresh reads only logs that are not in the ledger and never lists log directories. Its last step publishes the new
serving table by writing the commit marker, so readers never see a partial refresh. Refreshes must not run concurrently.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.jobs.maintenance import compact
from scoutline.jobs.raw_sync import sync_logs, sync_master_files
from scoutline.operators.mappings import rejected_mappings, get_first_valid_mappings
from scoutline.operators.quality import is_accepted, summarise_logs
from scoutline.operators.rounds import aggregate_log_file_rounds
from scoutline.operators.skew import hint_shuffle_join
from scoutline.schemas import (
    GAME_STATS_SCHEMA,
    LOG_KEY,
    LOG_OUTCOME_SCHEMA,
    MAPPING_KEY,
)
from scoutline.session import run_together
from scoutline.sources.catalog import (
    rejected_mappings_table,
    serving_table,
    stats_table,
)
from scoutline.sources.filesystem import FileSystem, ManagedFolder
from scoutline.sources.raw_zone import RawZone
from scoutline.sources.scratch import materialize, scratch_scope
from scoutline.sources.table import Table, empty_dataframe

LOADED_STATS_SCHEMA = f"{GAME_STATS_SCHEMA}, platform_game_id string, refresh_no int"

_WRITER = "refresh"


class Warehouse:
    """The warehouse tables under ``folder``. Staging and serving use ``table_format``, which must not change."""

    def __init__(self, spark: SparkSession, folder: str, table_format: str = "parquet"):
        self._spark = spark
        self._folder = folder
        self._format = table_format
        self._files = FileSystem(spark, folder)
        ledger_schema = f"{LOG_OUTCOME_SCHEMA}, refresh_no int"
        self.ledger = Table(
            spark, f"{folder}/ledger", ledger_schema, ["refresh_no"], rebalance=False
        )
        self.staging = replace(
            stats_table(spark, f"{folder}/staging", table_format),
            schema=LOADED_STATS_SCHEMA,
        )
        self.rejected_mappings = rejected_mappings_table(spark, f"{folder}/reports")
        self.broken_archives = Table(
            spark, f"{folder}/reports/broken_archives", "target_path string"
        )

    def refresh(
        self,
        source_root: str,
        leagues: Sequence[str] | None = None,
        years: Sequence[int] | None = None,
    ) -> None:
        """Sync new files, validate the logs that now have a valid mapping, and publish the stats.

        Each log is validated once, regardless of later mapping records. Logs with no valid mapping or a corrupt archive
        are deferred to a later refresh. If the last refresh was interrupted after validation, this only completes it.
        """
        refresh_no = self.last_refresh() + 1
        if refresh_no in self.ledger.versions(_WRITER):
            self.ledger.append_once(
                empty_dataframe(self._spark, self.ledger.schema), _WRITER, refresh_no
            )
        else:
            with scratch_scope(self._spark):
                self._judge_new_logs(
                    RawZone(self._spark, source_root, leagues, years), refresh_no
                )
        accepted_logs = self.ledger.read().filter(
            is_accepted() & (F.col("refresh_no") == refresh_no)
        )
        self.staging.append_once(
            accepted_logs.select("*", F.inline("summary")), _WRITER, refresh_no
        )
        is_unchanged = refresh_no > 1 and accepted_logs.isEmpty()
        serving_name = (
            self._serving_name(refresh_no - 1)
            if is_unchanged
            else self._compact(refresh_no)
        )
        self._files.write_text(f"{self._folder}/published/{refresh_no}", serving_name)

    def last_refresh(self) -> int:
        """Return the number of the last completed refresh, or 0 if there is none."""
        marker_names = self._files.glob(f"{self._folder}/published", "*")
        return max((int(name) for name in marker_names if name.isdecimal()), default=0)

    def serving(self) -> Table:
        """Return the serving table of the last completed refresh."""
        refresh_no = self.last_refresh()
        if not refresh_no:
            raise FileNotFoundError(f"No refresh of {self._folder} has finished yet")
        return self._serving_at(
            f"{self._folder}/serving/{self._serving_name(refresh_no)}"
        )

    def file_statuses(self) -> DataFrame:
        """Return every processed log with its validation status and the refresh that processed it."""
        return self.ledger.read_or_empty().select(*LOG_KEY, "status", "refresh_no")

    def _judge_new_logs(self, upstream: RawZone, refresh_no: int) -> None:
        zone = replace(upstream, root=f"{self._folder}/raw")
        master_files = sync_master_files(
            self._spark, upstream.root, zone.root, upstream.leagues
        )
        self._files.make_folder(zone.root)
        records = materialize(zone.mapping_records(), "records")
        candidate_logs = upstream.possible_logs(records.select(MAPPING_KEY).distinct())
        sync_results = sync_logs(
            candidate_logs.join(
                hint_shuffle_join(self.file_statuses()), LOG_KEY, "left_anti"
            ),
            upstream.root,
            zone.root,
        )
        failed_files = sync_results.unionByName(
            master_files, allowMissingColumns=True
        ).filter("action = 'failed'")

        mappings = materialize(get_first_valid_mappings(records), "mappings")
        mapped_logs = sync_results.filter("action <> 'failed'").join(
            hint_shuffle_join(mappings), MAPPING_KEY, "left_semi"
        )
        logs = summarise_logs(
            aggregate_log_file_rounds(
                zone.log_texts(mapped_logs.withColumnRenamed("target_path", "path")),
                mappings,
            )
        )
        run_together(
            self._spark,
            lambda: self.ledger.append_once(
                logs.withColumn("refresh_no", F.lit(refresh_no)), _WRITER, refresh_no
            ),
            lambda: self.rejected_mappings.overwrite(rejected_mappings(records)),
            lambda: self.broken_archives.overwrite(failed_files),
        )

    def _compact(self, refresh_no: int) -> str:
        """Compact staging into a new serving table, verify it, and return its name."""
        folder = ManagedFolder(
            self._spark, f"{self._folder}/serving", f"refresh-{refresh_no}"
        )
        try:
            compact(self.staging, self._serving_at(folder.path))
        except Exception:
            folder.remove()
            raise
        return folder.path.rpartition("/")[2]

    def _serving_name(self, refresh_no: int) -> str:
        return self._files.read_text(f"{self._folder}/published/{refresh_no}")

    def _serving_at(self, path: str) -> Table:
        return replace(
            serving_table(self._spark, path, self._format), schema=LOADED_STATS_SCHEMA
        )


def refresh_warehouse(
    spark: SparkSession,
    source_root: str,
    folder: str,
    leagues: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Run ``Warehouse.refresh`` and return the serving table: stats with each row's source log and refresh number."""
    warehouse = Warehouse(spark, folder, table_format)
    warehouse.refresh(source_root, leagues, years)
    return warehouse.serving().read()
