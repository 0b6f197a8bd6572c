"""Single-pass aggregation of events to one row per round, which is all that the match jobs and reports need.

JSON parsing is by far the most expensive step, so rosters, hits, verdicts and error flags are computed together:

1. Events with the same grouping key, such as all hits by one player on another in one round, are
   pre-aggregated before the first shuffle. A round yields few rows regardless of its event count.
2. Each round is aggregated into one row, whose arrays are bounded by the number of slots rather than the
   number of events. The round is part of the key, so a very long log is spread across many tasks.
3. Rounds are joined to their mapping with a skew join that can split such a log, and slots are resolved to global ids.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.functions.aggregates import (
    try_sum_columns,
    aggregate_columns,
    sum_columns,
)
from scoutline.operators.events import (
    is_malformed,
    has_event_name,
    is_noise,
    parse_events,
    split_log_files,
)
from scoutline.operators.rosters import resolved_roster, is_roster_event
from scoutline.operators.skew import hint_shuffle_join, skew_join
from scoutline.schemas import (
    CONFIGURATION,
    GAME_VERDICT,
    HIT,
    LOG_KEY,
    MAPPING_KEY,
    MEASURES,
    PLAYER_SIDE_KEY,
    ROUND_KEY,
    VERDICT,
)

GAME_IDS = ["tournament_id", "esports_game_id"]
ERROR_FLAGS = ["malformed_log", "unmapped_slot", "missing_causer"]

_AGGREGATED_EVENTS = [CONFIGURATION, HIT, VERDICT, GAME_VERDICT]

# Roster entries whose player dealt or took at least one hit in the round.
ACTIVE_ROSTER_ENTRIES = (
    "filter(roster, seat -> array_contains(fighters, seat.player_id))"
)


def _sum_duels_sql(measure: str, *id_fields: str) -> str:
    contribution_sql = " + ".join(
        f"IF(duel.{id_field} = player_id, duel.{measure}, 0)" for id_field in id_fields
    )
    return f"aggregate(duels, 0L, (total, duel) -> try_add(total, {contribution_sql}))"


# Totals for ``player_id`` over a round's duels; null on 64-bit overflow.
PLAYER_TOTAL_EXPRS = [
    f"{_sum_duels_sql('hits', 'causer_id', 'victim_id')} AS entries",
    f"{_sum_duels_sql('damage', 'causer_id')} AS damage_dealt",
    f"{_sum_duels_sql('damage', 'victim_id')} AS damage_taken",
    f"{_sum_duels_sql('kills', 'causer_id')} AS players_killed",
]

_RESOLVED_DUELS = """
    transform(slot_duels, duel -> struct(
        player_slots[duel.causer_slot] AS causer_id,
        player_slots[duel.victim_slot] AS victim_id,
        duel.hits, duel.damage, duel.kills, duel.first_pos, duel.first_kill_pos, duel.first_kill_time))
"""

# Only the content of the configuration selected for a round can invalidate the log.
_ERROR_FLAG_EXPRS = [
    """malformed OR (seats IS NOT NULL AND (attacker_slot IS NULL
        OR exists(seats, seat -> seat.team_slot IS NULL OR seat.player_slot IS NULL))) AS malformed_log""",
    """exists(slot_duels.causer_slot || slot_duels.victim_slot, slot -> slot IS NOT NULL AND player_slots[slot] IS NULL)
        OR exists(roster, seat -> seat.team_id IS NULL OR seat.player_id IS NULL) IS TRUE AS unmapped_slot""",
    "exists(slot_duels, duel -> duel.causer_slot IS NULL) AS missing_causer",
]


def aggregate_feed_rounds(
    feed: DataFrame, mappings: DataFrame, kill_times: bool = False
) -> DataFrame:
    """Aggregate the feed to one row per round of every mapped log; events outside any round have a null round.

    In addition to the round key and the mapping's ``GAME_IDS``, each row contains:

    - ``roster``: the entries of the round's first non-empty configuration, or null;
    - ``duels``: the ``hits``, ``damage`` and ``kills`` per causer and victim, with the positions of
      the first hit and the first kill. The first kill's timestamp is read only if ``kill_times`` is set;
    - ``fighters``: the players who appear in any duel;
    - ``winning_team_id`` and ``cause`` from the last verdict, which for the null round is the game verdict;
    - ``first_map``: the first map reported;
    - ``raw_events``, ``kept_events`` and one column for each of ``ERROR_FLAGS``.
    """
    events = parse_events(feed, _AGGREGATED_EVENTS).withColumn(
        "malformed", is_malformed()
    )
    return _aggregate_rounds(events, mappings, kill_times)


def aggregate_log_file_rounds(
    files: DataFrame, mappings: DataFrame, kill_times: bool = False
) -> DataFrame:
    """Like ``aggregate_feed_rounds``, but for whole log files."""
    malformed = F.when(F.isnull("event_pos"), ~F.col("is_readable")).otherwise(
        is_malformed()
    )
    events = parse_events(split_log_files(files), _AGGREGATED_EVENTS).withColumn(
        "malformed", malformed
    )
    return _aggregate_rounds(events, mappings, kill_times)


def compute_round_player_damage(rounds: DataFrame) -> DataFrame:
    """Sum ``entries`` (hits dealt and taken), damage and kills per round, team, side and player."""
    player_rounds = rounds.selectExpr(
        "*", f"inline({ACTIVE_ROSTER_ENTRIES})"
    ).selectExpr("*", *PLAYER_TOTAL_EXPRS)
    return player_rounds.groupBy(*ROUND_KEY, *PLAYER_SIDE_KEY).agg(
        *try_sum_columns("entries", *MEASURES)
    )


def _aggregate_rounds(
    events: DataFrame, mappings: DataFrame, kill_times: bool
) -> DataFrame:
    aggregated = _group_by_round(
        _preaggregate_events(events, kill_times).repartition(*ROUND_KEY)
    )
    rounds = skew_join(aggregated, hint_shuffle_join(mappings), MAPPING_KEY)
    return rounds.withColumns(
        {"roster": resolved_roster(), "duels": F.expr(_RESOLVED_DUELS)}
    ).selectExpr(
        *ROUND_KEY,
        *GAME_IDS,
        "roster",
        "duels",
        "array_union(duels.causer_id, duels.victim_id) AS fighters",
        "team_slots[verdict.winner_slot] AS winning_team_id",
        "verdict.cause",
        "first_map",
        "raw_events",
        "kept_events",
        *_ERROR_FLAG_EXPRS,
    )


@cache
def _event_grouping_columns() -> list[Column]:
    """Return the event attributes to group by, excluding position and measures."""
    round_verdict = F.struct("winner_slot", "cause")
    game_verdict = F.struct(F.col("game_winner_slot").alias("winner_slot"), "cause")
    verdict = F.when(
        has_event_name(VERDICT) & F.isnotnull("round_num"), round_verdict
    ).when(has_event_name(GAME_VERDICT), game_verdict)
    return [
        F.when(has_event_name(HIT, VERDICT), F.col("round_num"))
        .otherwise(F.col("config_round"))
        .alias("round_num"),
        F.when(is_roster_event(), F.struct("attacker_slot", "seats")).alias("lineup"),
        verdict.alias("verdict"),
        *map(F.col, ["causer_slot", "victim_slot", "map_name"]),
    ]


def _preaggregate_events(events: DataFrame, kill_times: bool) -> DataFrame:
    kill_pos_sql = "CASE WHEN is_kill = 1 THEN event_pos END"
    kill_time_sql = (
        "CASE WHEN is_kill = 1 THEN wall_time END"
        if kill_times
        else "CAST(NULL AS timestamp)"
    )
    return events.groupBy(*LOG_KEY, *_event_grouping_columns()).agg(
        F.expr("count(event_pos) AS raw_events"),
        F.count_if(~is_noise()).alias("kept_events"),
        F.expr("count(is_kill) AS hits"),
        F.expr("try_sum(coalesce(damage, 0)) AS damage"),
        F.expr("sum(is_kill) AS kills"),
        F.expr("min(event_pos) AS first_pos"),
        F.expr("max(event_pos) AS last_pos"),
        F.expr(f"min({kill_pos_sql}) AS first_kill_pos"),
        F.expr(f"min_by({kill_time_sql}, {kill_pos_sql}) AS first_kill_time"),
        *aggregate_columns("bool_or", "malformed"),
    )


def _group_by_round(event_groups: DataFrame) -> DataFrame:
    duel_sql = "struct(causer_slot, victim_slot, hits, damage, kills, first_pos, first_kill_pos, first_kill_time)"
    rounds = event_groups.groupBy(ROUND_KEY).agg(
        F.expr(f"collect_list({duel_sql}) FILTER (WHERE hits > 0) AS slot_duels"),
        F.expr("min_by(lineup, first_pos) FILTER (WHERE lineup IS NOT NULL) AS lineup"),
        F.expr(
            "max_by(verdict, last_pos) FILTER (WHERE verdict IS NOT NULL) AS verdict"
        ),
        F.expr(
            "min(struct(first_pos, map_name)) FILTER (WHERE map_name IS NOT NULL) AS first_map"
        ),
        *sum_columns("raw_events", "kept_events"),
        *aggregate_columns("bool_or", "malformed"),
    )
    return rounds.select("*", "lineup.*")
