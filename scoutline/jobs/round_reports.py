"""Write all round and kill reports with a single pass over the feed."""

from functools import partial

from pyspark.sql import DataFrame

from scoutline.operators import kills, outcomes
from scoutline.operators.mappings import get_first_valid_mappings
from scoutline.operators.quality import accepted_rounds
from scoutline.operators.rounds import aggregate_feed_rounds
from scoutline.schemas import SEASON_KEY
from scoutline.session import run_together
from scoutline.sources.scratch import materialize, scratch_scope
from scoutline.sources.table import Table

REPORTS = {
    "round_results": outcomes.round_results,
    "pistol_round_stats": outcomes.pistol_round_stats,
    "opening_duels": kills.opening_duels,
    "trade_kills": kills.trade_kills,
    "kills_deaths_assists": kills.kills_deaths_assists,
    "friendly_fire_report": kills.friendly_fire,
}


def write_round_reports(
    feed: DataFrame, mapping_records: DataFrame, reports_dir: str
) -> dict[str, Table]:
    """Overwrite one table per report under ``reports_dir``, partitioned by league and, where present, year."""
    spark = feed.sparkSession

    def write_report(name: str, rounds: DataFrame) -> Table:
        report = REPORTS[name](rounds)
        partition_by = [column for column in SEASON_KEY if column in report.columns]
        table = Table(
            spark, f"{reports_dir}/{name}", report.schema.toDDL(), partition_by
        )
        table.overwrite(report)
        return table

    with scratch_scope(spark):
        accepted = accepted_rounds(
            aggregate_feed_rounds(
                feed, get_first_valid_mappings(mapping_records), kill_times=True
            )
        )
        rounds = materialize(accepted, "accepted")
        return dict(
            zip(
                REPORTS,
                run_together(
                    spark, *(partial(write_report, name, rounds) for name in REPORTS)
                ),
            )
        )
