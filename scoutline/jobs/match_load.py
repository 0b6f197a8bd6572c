"""Load game logs into the stats table. Invalid games are skipped entirely and by default do not fail the load."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.operators.events import is_signal, split_log_files, unwrap_events
from scoutline.operators.mappings import rejected_mappings, get_first_valid_mappings
from scoutline.operators.quality import (
    accepted_stats,
    fail_on_invalid_logs,
    get_game_statuses,
    is_accepted,
    summarise_logs,
)
from scoutline.operators.rounds import aggregate_feed_rounds, aggregate_log_file_rounds
from scoutline.operators.skew import flag_possible_matches, filter_by_keys, skew_join
from scoutline.schemas import GAME_KEY, LOG_KEY, LOG_FIELDS, MAPPING_KEY
from scoutline.session import run_together
from scoutline.sources.catalog import (
    rejected_mappings_table,
    skipped_games_table,
    stats_table,
)
from scoutline.sources.raw_zone import RawZone
from scoutline.sources.scratch import materialize, scratch_scope
from scoutline.sources.table import Table

PRESENT = "present"


def _filter_by_values(
    df: DataFrame, column: str, values: Sequence[str | int] | None
) -> DataFrame:
    return df if values is None else df.filter(F.col(column).isin(list(values)))


def _split_stored_logs(
    logs: DataFrame, mappings: DataFrame, stored: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the mapped logs into those of already stored games and those of new games."""
    mapped_logs = logs.join(
        mappings.select(*MAPPING_KEY, "esports_game_id"), MAPPING_KEY
    )
    flagged = materialize(
        skew_join(
            mapped_logs, stored.withColumn("status", F.lit(PRESENT)), GAME_KEY, "left"
        ),
        "present",
    )
    return flagged.dropna(subset="status").select(
        *LOG_KEY, "esports_game_id", "status"
    ), flagged.filter(F.isnull("status"))


def _validate_log_files(
    zone: RawZone, candidate_logs: DataFrame, mappings: DataFrame
) -> DataFrame:
    return materialize(
        summarise_logs(
            aggregate_log_file_rounds(zone.log_texts(candidate_logs), mappings)
        ),
        "logs",
    )


@dataclass(frozen=True)
class CheckedLogs:
    """Validation results: all mapping records, the valid mappings, and each mapped log's summary and status.

    Logs of games already in ``stored`` are not read and get the status ``present``.
    """

    records: DataFrame
    mappings: DataFrame
    logs: DataFrame

    @classmethod
    def from_feed(
        cls,
        feed: DataFrame,
        records: DataFrame,
        leagues: Sequence[str] | None = None,
        years: Sequence[int] | None = None,
        stored: DataFrame | None = None,
    ) -> "CheckedLogs":
        feed = _filter_by_values(
            _filter_by_values(feed, "league_alias", leagues), "year", years
        )
        records = _filter_by_values(records, "league_alias", leagues)
        mappings = get_first_valid_mappings(records)
        if stored is None:
            return cls(
                records,
                mappings,
                materialize(
                    summarise_logs(aggregate_feed_rounds(feed, mappings)), "logs"
                ),
            )
        stored_logs, new_logs = _split_stored_logs(
            feed.select(LOG_KEY).distinct(), mappings, stored
        )
        # Prefilter with a bitmap, as an exact join could shuffle every event body. False positives are dropped below.
        events = flag_possible_matches(feed, new_logs, LOG_KEY, "may_be_new").filter(
            "may_be_new"
        )
        logs = materialize(
            filter_by_keys(
                summarise_logs(aggregate_feed_rounds(events, mappings)),
                new_logs,
                *LOG_KEY,
            ),
            "logs",
        )
        return cls(
            records, mappings, logs.unionByName(stored_logs, allowMissingColumns=True)
        )

    @classmethod
    def from_files(
        cls, zone: RawZone, stored: DataFrame | None = None
    ) -> "CheckedLogs":
        """Validate a raw zone's log files, deriving their paths from the mappings to avoid listing log directories."""
        records = materialize(zone.mapping_records(), "records")
        mappings = materialize(get_first_valid_mappings(records), "mappings")
        candidate_logs = zone.possible_logs(mappings)
        if stored is None:
            return cls(
                records, mappings, _validate_log_files(zone, candidate_logs, mappings)
            )
        stored_logs, new_logs = _split_stored_logs(candidate_logs, mappings, stored)
        return cls(
            records,
            mappings,
            _validate_log_files(zone, new_logs, mappings).unionByName(
                stored_logs, allowMissingColumns=True
            ),
        )

    def statuses(self) -> DataFrame:
        return get_game_statuses(self.logs, self.mappings)

    def store(
        self,
        write_logs: Callable[[DataFrame], object],
        reports_dir: str,
        strict: bool = False,
    ) -> None:
        """Call ``write_logs`` on the logs while concurrently reporting skipped games and rejected mappings."""
        spark = self.logs.sparkSession
        skipped_games = self.statuses().filter(
            ~is_accepted() & (F.col("status") != PRESENT)
        )
        if strict:
            fail_on_invalid_logs(self.logs)
        run_together(
            spark,
            lambda: write_logs(self.logs),
            lambda: skipped_games_table(spark, reports_dir).overwrite(skipped_games),
            lambda: rejected_mappings_table(spark, reports_dir).overwrite(
                rejected_mappings(self.records)
            ),
        )

    def append_to(
        self, table: Table, reports_dir: str, strict: bool = False
    ) -> DataFrame:
        """Append the accepted games and return the updated table."""
        self.store(lambda logs: table.append(accepted_stats(logs)), reports_dir, strict)
        return table.read()


def load_log_files(
    spark: SparkSession,
    raw_root: str,
    target_path: str,
    reports_dir: str,
    leagues: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    strict: bool = False,
    table_format: str = "parquet",
) -> DataFrame:
    """Append the games under ``raw_root`` to the stats table at ``target_path`` and return that table.

    This run's ``skipped_games`` and ``rejected_mappings`` are written to ``reports_dir``. With ``strict``, a malformed
    log or an unmapped slot fails the load before anything is written. The append is not idempotent: to reload the
    same games, use ``maintenance.resume_load`` or ``maintenance.upsert_games``.
    """
    with scratch_scope(spark):
        checked_logs = CheckedLogs.from_files(RawZone(spark, raw_root, leagues, years))
        return checked_logs.append_to(
            stats_table(spark, target_path, table_format), reports_dir, strict
        )


def load_feed(
    feed: DataFrame,
    mapping_records: DataFrame,
    target_path: str,
    reports_dir: str,
    leagues: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    strict: bool = False,
    table_format: str = "parquet",
) -> DataFrame:
    """Load games like ``load_log_files``, but from a feed with one row per event, so logs can be of any length."""
    with scratch_scope(feed.sparkSession):
        checked_logs = CheckedLogs.from_feed(feed, mapping_records, leagues, years)
        return checked_logs.append_to(
            stats_table(feed.sparkSession, target_path, table_format),
            reports_dir,
            strict,
        )


def unpack_log_files(zone: RawZone, reports_dir: str) -> DataFrame:
    """Explode every log file into one row per event, filtering out noise events.

    Files that are not a complete JSON array of objects produce no events and are listed in the
    ``unreadable_files`` report.
    """
    events = unwrap_events(split_log_files(zone.log_texts()))
    columns = [*LOG_KEY, "event_pos", "event_name", "seq_num", "round_num", "payload"]
    unreadable_path = F.when(~F.col("is_readable"), F.col("path")).alias("path")
    filtered_events = events.filter(is_signal() | ~F.col("is_readable"))
    unpacked = materialize(filtered_events.select(*columns, unreadable_path), "events")
    report_table = Table(
        zone.spark, f"{reports_dir}/unreadable_files", f"{LOG_FIELDS}, path string"
    )
    report_table.overwrite(unpacked.dropna(subset="path"))
    return unpacked.filter(F.isnull("path")).drop("path")
