"""Load spending and ability use per game, player and side. Events with no matching player never fail the load."""

from pyspark.sql import DataFrame, SparkSession

from scoutline.operators.economy import (
    count_actions,
    aggregate_economy_by_side,
    attribute_actions,
    get_round_lineups,
)
from scoutline.operators.mappings import get_first_valid_mappings
from scoutline.operators.quality import accepted_rounds
from scoutline.operators.rounds import aggregate_feed_rounds
from scoutline.schemas import LOG_KEY, LOG_FIELDS, SEASON_KEY
from scoutline.session import run_together
from scoutline.sources.scratch import materialize, scratch_scope
from scoutline.sources.table import Table


def economy_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> Table:
    """Return the table of purchases and ability uses per log, player and side.

    ``unpriced`` counts purchases with no parseable cost.
    """
    schema = (
        f"{LOG_FIELDS}, player_id bigint, team_mode string, rounds bigint, "
        "purchases bigint, spent bigint, unpriced bigint, ability_uses bigint, top_ability string"
    )
    return Table(
        spark, path, schema, SEASON_KEY, sort_by=["player_id"], format=table_format
    )


def rejected_events_table(spark: SparkSession, reports_dir: str) -> Table:
    """Return the table of rejected purchases and ability uses, with reason ``no_player``, ``no_round`` or ``no_side``."""
    schema = f"{LOG_FIELDS}, event_pos bigint, event_name string, reason string"
    return Table(spark, f"{reports_dir}/set_aside_events", schema)


def load_economy(
    events_df: DataFrame,
    raw_mappings_df: DataFrame,
    target_path: str,
    reports_dir: str,
    table_format: str = "parquet",
) -> DataFrame:
    """Rebuild the economy table at ``target_path`` from logs that pass the quality checks, and return it."""
    spark = events_df.sparkSession
    table = economy_table(spark, target_path, table_format)
    mappings_df = get_first_valid_mappings(raw_mappings_df)
    with scratch_scope(spark):
        lineups_df = materialize(
            get_round_lineups(
                accepted_rounds(aggregate_feed_rounds(events_df, mappings_df))
            ),
            "lineups",
        )
        action_counts_df = materialize(
            count_actions(attribute_actions(events_df, mappings_df, lineups_df)),
            "actions",
        )
        rejected_df = action_counts_df.filter("set_aside IS NOT NULL").select(
            *LOG_KEY, "set_aside.*"
        )
        run_together(
            spark,
            lambda: table.replace_all(
                aggregate_economy_by_side(action_counts_df, lineups_df)
            ),
            lambda: rejected_events_table(spark, reports_dir).overwrite(rejected_df),
        )
    return table.read()
