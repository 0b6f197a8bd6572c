"""Spending and ability usage metrics, derived from events that the player stats do not use.

Only candidate event bodies are parsed, and they are projected to a few typed columns before the shuffle. To avoid skew
from very long logs, each step is keyed by sequence number or round, or uses partial aggregation or a skew join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.functions.aggregates import sum_columns
from scoutline.functions.ids import resolve_slot
from scoutline.operators.events import has_event_name, parse_events_named
from scoutline.operators.kills import player_side_sql, with_sides
from scoutline.operators.ordering import first_per_group
from scoutline.operators.skew import skew_join
from scoutline.schemas import ABILITY_USE, LOG_KEY, MAPPING_KEY, PURCHASE, ROUND_KEY

AMOUNT_COLUMNS = ["purchases", "spent", "unpriced", "ability_uses"]

_SIDE_KEY = [*LOG_KEY, "player_id", "team_mode"]


def get_round_lineups(rounds: DataFrame) -> DataFrame:
    """Return ``players`` and ``attackers`` for each ``accepted_rounds`` row that has a roster."""
    return with_sides(rounds.filter("roster IS NOT NULL")).select(
        *ROUND_KEY, "players", "attackers"
    )


def attribute_actions(
    feed: DataFrame, mappings: DataFrame, lineups: DataFrame
) -> DataFrame:
    """Attribute purchases and ability uses to a ``player_id`` and ``team_mode``, for the logs in ``lineups``.

    Events are deduplicated by log, name and sequence number, keeping the first occurrence. An event that cannot
    be attributed gets a ``reason``: ``no_player``, ``no_round`` or ``no_side``.
    """
    slot = F.coalesce("buyer_slot", "user_slot").alias("slot")
    events = parse_events_named(feed, PURCHASE, ABILITY_USE)
    events = events.select(
        *ROUND_KEY, "event_pos", "event_name", "seq_num", slot, "cost", "ability"
    )
    deduped = first_per_group(
        events, [*LOG_KEY, "event_name", "seq_num"], ["event_pos"]
    )
    log_mappings = (
        lineups.select(LOG_KEY)
        .distinct()
        .join(mappings.select(*MAPPING_KEY, "player_slots"), MAPPING_KEY)
    )
    resolved = skew_join(deduped, log_mappings, LOG_KEY).withColumn(
        "player_id", resolve_slot("player_slots", "slot")
    )
    with_lineup = skew_join(resolved.drop("player_slots"), lineups, ROUND_KEY, "left")
    reason = """CASE WHEN player_id IS NULL THEN 'no_player'
                     WHEN round_num IS NULL THEN 'no_round'
                     WHEN team_mode IS NULL THEN 'no_side' END"""
    actions = with_lineup.withColumn(
        "team_mode", F.expr(player_side_sql("player_id"))
    ).withColumn("reason", F.expr(reason))
    return actions.select(
        *_SIDE_KEY, "round_num", "event_pos", "event_name", "cost", "ability", "reason"
    )


def count_actions(actions: DataFrame) -> DataFrame:
    """Aggregate ``AMOUNT_COLUMNS`` per log, player, side and ability.

    Each event with a rejection ``reason`` keeps its own row, with the details in ``set_aside``.
    """
    rejection = F.when(
        F.isnotnull("reason"), F.struct("event_pos", "event_name", "reason")
    ).alias("set_aside")
    return actions.groupBy(*_SIDE_KEY, "ability", rejection).agg(
        F.count_if(has_event_name(PURCHASE)).alias("purchases"),
        F.sum("cost").alias("spent"),
        F.count_if(has_event_name(PURCHASE) & F.isnull("cost")).alias("unpriced"),
        F.count_if(has_event_name(ABILITY_USE)).alias("ability_uses"),
    )


def aggregate_economy_by_side(counts: DataFrame, lineups: DataFrame) -> DataFrame:
    """Aggregate ``rounds``, ``AMOUNT_COLUMNS`` and ``top_ability`` per log, player and side played.

    Ties for the most used ability are broken by name, ascending.
    """
    players = lineups.withColumn("player_id", F.explode("players"))
    rounds_played = players.selectExpr(
        *LOG_KEY,
        "player_id",
        f"{player_side_sql('player_id')} AS team_mode",
        "1 AS rounds",
    )
    combined = rounds_played.unionByName(
        counts.filter("set_aside IS NULL"), allowMissingColumns=True
    ).fillna(0, ["rounds", *AMOUNT_COLUMNS])
    top_ability = "min_by(ability, struct(-ability_uses, ability)) FILTER (WHERE ability IS NOT NULL) AS top_ability"
    return combined.groupBy(_SIDE_KEY).agg(
        *sum_columns("rounds", *AMOUNT_COLUMNS), F.expr(top_ability)
    )
