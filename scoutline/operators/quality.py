"""Game summaries and the data quality checks that accept or reject each log as a whole."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.errors import MalformedLogError
from scoutline.functions.aggregates import (
    try_sum_columns,
    aggregate_columns,
    sum_columns,
)
from scoutline.operators.rounds import (
    ACTIVE_ROSTER_ENTRIES,
    ERROR_FLAGS,
    GAME_IDS,
    PLAYER_TOTAL_EXPRS,
)
from scoutline.operators.skew import hint_shuffle_join, skew_join
from scoutline.schemas import (
    LOG_KEY,
    MAPPING_KEY,
    MEASURES,
    PLAYER_SIDE_KEY,
    ROUND_KEY,
    ROWS_PER_GAME,
    STATS_COLUMNS,
)
from scoutline.sources.scratch import materialize

# Statuses that indicate a corrupt export rather than an unusual game.
STRICT_FAILURE_STATUSES = ["malformed_log", "unmapped_slot"]

_EVENT_COUNT_COLUMNS = ["raw_events", "kept_events"]


def is_accepted() -> Column:
    return F.col("status") == "ok"


def summarise_logs(rounds: DataFrame, expected_rows: int = ROWS_PER_GAME) -> DataFrame:
    """Aggregate rounds to one row per log, with its ``summary`` per player and side, row counts, map and ``status``.

    The status is the first of these that applies: ``malformed_log``, ``unmapped_slot``,
    ``missing_causer``, ``empty_side`` (no roster or no hit), ``bad_row_count`` and ``ok``. A log in which a
    player's total damage overflows a 64-bit integer is malformed.
    """
    # Explode each round into one row per active roster entry, plus a null-player row for the round-level fields.
    round_fields = [*ERROR_FLAGS, *_EVENT_COUNT_COLUMNS, "first_map"]
    round_fields += [
        "roster IS NOT NULL AS has_roster",
        "size(fighters) > 0 AS has_hits",
    ]
    exploded = (
        rounds.selectExpr(
            "*", f"inline(nvl({ACTIVE_ROSTER_ENTRIES}, array()) || array(NULL))"
        )
        .selectExpr(
            "*",
            *PLAYER_TOTAL_EXPRS,
            f"IF(player_id IS NULL, struct({', '.join(round_fields)}), NULL) AS facts",
        )
        .select(*LOG_KEY, *GAME_IDS, *PLAYER_SIDE_KEY, "entries", *MEASURES, "facts.*")
    )
    agg_exprs = [
        *aggregate_columns("bool_or", *ERROR_FLAGS, "has_roster", "has_hits"),
        *sum_columns("entries", *_EVENT_COUNT_COLUMNS),
    ]
    player_sides = exploded.groupBy(
        *LOG_KEY, *GAME_IDS, *PLAYER_SIDE_KEY, "first_map.map_name"
    ).agg(
        *agg_exprs,
        *try_sum_columns(*MEASURES),
        F.expr("min(first_map.first_pos) AS map_pos"),
    )
    logs = player_sides.groupBy(*LOG_KEY, *GAME_IDS).agg(
        *agg_exprs,
        F.expr("min_by(map_name, map_pos) AS map_name"),
        F.count("player_id").alias("summary_rows"),
        F.expr("bool_or(damage_dealt IS NULL OR damage_taken IS NULL) AS overflows"),
        F.collect_list(
            F.when(F.isnotnull("player_id"), F.struct(*PLAYER_SIDE_KEY, *MEASURES))
        ).alias("summary"),
    )
    status_sql = f"""
        CASE WHEN malformed_log OR overflows THEN 'malformed_log'
             WHEN unmapped_slot THEN 'unmapped_slot'
             WHEN missing_causer THEN 'missing_causer'
             WHEN NOT (has_roster AND has_hits) THEN 'empty_side'
             WHEN summary_rows <> {expected_rows:d} THEN 'bad_row_count'
             ELSE 'ok' END AS status
    """
    return logs.selectExpr(
        *LOG_KEY,
        *GAME_IDS,
        status_sql,
        *_EVENT_COUNT_COLUMNS,
        "coalesce(entries, 0) AS joined_rows",
        "summary_rows",
        "map_name",
        "summary",
    )


def explode_summaries(logs: DataFrame) -> DataFrame:
    """Return one row per log, team, side and player, regardless of the log's status."""
    return logs.select(*LOG_KEY, *GAME_IDS, "map_name", F.inline("summary"))


def accepted_stats(logs: DataFrame) -> DataFrame:
    """Return the stats table rows from accepted logs."""
    return (
        logs.filter(is_accepted())
        .select("*", F.inline("summary"))
        .select(STATS_COLUMNS)
    )


def get_game_statuses(logs: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return the status of every log, plus a ``missing_file`` row with a null year for each mapping without a log."""
    joined = mappings.select(MAPPING_KEY).join(
        hint_shuffle_join(logs.select(*LOG_KEY, "status")), MAPPING_KEY, "left"
    )
    return joined.select(
        *LOG_KEY, F.coalesce("status", F.lit("missing_file")).alias("status")
    )


def fail_on_invalid_logs(statuses: DataFrame) -> None:
    """Enforce strict mode: raise if any log is malformed or uses a slot that is missing from its mapping."""
    examples = (
        statuses.filter(F.col("status").isin(STRICT_FAILURE_STATUSES))
        .select(*LOG_KEY, "status")
        .take(5)
    )
    if examples:
        details = "; ".join(
            f"{league}/{year}/{game}: {status}"
            for league, year, game, status in examples
        )
        raise MalformedLogError(f"Broken game logs, among them {details}")


def accepted_rounds(rounds: DataFrame) -> DataFrame:
    """Return the aggregated rounds of accepted logs, each with its log's ``map_name``.

    The rounds are used for both validation and output, so they are materialized to avoid parsing twice.
    """
    rounds = materialize(rounds, "rounds")
    accepted_logs = (
        summarise_logs(rounds).filter(is_accepted()).select(*LOG_KEY, "map_name")
    )
    valid_rounds = skew_join(
        rounds.filter(F.isnotnull("round_num")), accepted_logs, LOG_KEY
    )
    return valid_rounds.select(
        *ROUND_KEY, "map_name", "roster", "duels", "winning_team_id", "cause"
    )
