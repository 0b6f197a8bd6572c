"""Round outcomes and player performance per map."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutline.functions.aggregates import sum_columns
from scoutline.functions.game import ATTACK, DEFENCE, net_damage
from scoutline.operators.kills import team_on_side_sql
from scoutline.operators.ordering import Ordered
from scoutline.operators.quality import is_accepted, explode_summaries
from scoutline.operators.requests import join_requested_players
from scoutline.schemas import LOG_KEY, MEASURES, ROUND_KEY, SEASON_KEY

# The first round of each half, which both teams start with pistols only.
PISTOL_ROUNDS = (1, 13)

IS_PISTOL_ROUND = f"round_num IN {PISTOL_ROUNDS}"
IS_DECIDED = "roster IS NOT NULL AND winning_team_id IS NOT NULL"
WINNING_PLAYER_IDS = (
    "array_distinct(filter(roster, seat -> seat.team_id = winning_team_id).player_id)"
)


def round_results(rounds: DataFrame) -> DataFrame:
    """Return the map, sides, winner and winner's running score for every round that has a roster."""
    results = rounds.filter("roster IS NOT NULL").selectExpr(
        *ROUND_KEY,
        "map_name",
        f"{team_on_side_sql(ATTACK)} AS attacking_team_id",
        f"{team_on_side_sql(DEFENCE)} AS defending_team_id",
        "winning_team_id",
        "cause",
    )
    wins = (
        Ordered.by_position(results, [*LOG_KEY, "winning_team_id"], "round_num")
        .with_row_number("wins")
        .rows
    )
    return wins.selectExpr(
        *results.columns, "IF(winning_team_id IS NULL, NULL, wins) AS winner_score"
    )


def pistol_round_stats(rounds: DataFrame) -> DataFrame:
    """Compare each player's record in decided pistol rounds with their other decided rounds."""
    # Consistent with the other stats, kills count twice for a player who is listed twice in the roster.
    kills_sql = """size(filter(listed, id -> id = player_id))
        * aggregate(duels, 0L, (total, duel) -> total + IF(duel.causer_id = player_id, duel.kills, 0))"""
    decided_rounds = rounds.filter(IS_DECIDED).selectExpr(
        "league_alias",
        f"{IS_PISTOL_ROUND} AS pistol",
        f"IF({IS_PISTOL_ROUND}, duels, array()) AS duels",
        f"{WINNING_PLAYER_IDS} AS winners",
        "roster.player_id AS listed",
    )
    player_rounds = decided_rounds.selectExpr(
        "*", "explode(array_distinct(listed)) AS player_id"
    ).selectExpr(
        "league_alias",
        "player_id",
        "pistol",
        "array_contains(winners, player_id) AS won",
        f"IF(pistol, {kills_sql}, 0) AS kills",
    )
    player_totals = player_rounds.groupBy("league_alias", "player_id").agg(
        F.expr("count_if(pistol) AS pistol_rounds"),
        F.expr("count_if(pistol AND won) AS pistol_wins"),
        F.expr("sum(kills) AS pistol_kills"),
        F.expr("count_if(NOT pistol) AS other_rounds"),
        F.expr("count_if(NOT pistol AND won) AS other_wins"),
    )
    win_rate_diff = F.try_divide("pistol_wins", "pistol_rounds") - F.try_divide(
        "other_wins", "other_rounds"
    )
    return player_totals.withColumn("pistol_edge", win_rate_diff)


def player_map_stats(logs: DataFrame) -> DataFrame:
    """Aggregate accepted logs by season, map, player and side."""
    return (
        explode_summaries(logs.filter(is_accepted()))
        .groupBy(*SEASON_KEY, "map_name", "player_id", "team_mode")
        .agg(
            F.count_distinct("platform_game_id").alias("games"), *sum_columns(*MEASURES)
        )
    )


def rank_lineup_maps(requests: DataFrame, logs: DataFrame) -> DataFrame:
    """Rank the maps that each request's players have played in its league and year, best first."""
    player_maps = (
        explode_summaries(logs.filter(is_accepted() & F.isnotnull("map_name")))
        .groupBy(*SEASON_KEY, "map_name", "player_id")
        .agg(
            F.count_distinct("platform_game_id").alias("appearances"),
            *sum_columns(*MEASURES),
        )
    )
    appearances = F.sum("appearances")
    lineup_maps = (
        join_requested_players(requests, player_maps, SEASON_KEY)
        .groupBy("request_id", "map_name")
        .agg(
            F.count_distinct("player_id").alias("players"),
            appearances.alias("appearances"),
            (F.sum("players_killed") / appearances).alias("kills_per_appearance"),
            (F.sum(net_damage()) / appearances).alias("net_per_appearance"),
        )
    )
    order_by = [
        F.desc("kills_per_appearance"),
        F.desc("net_per_appearance"),
        "map_name",
    ]
    map_rank = (
        F.row_number()
        .over(Window.partitionBy("request_id").orderBy(*order_by))
        .alias("map_rank")
    )
    return lineup_maps.select(
        "request_id",
        "map_name",
        map_rank,
        "players",
        "appearances",
        "kills_per_appearance",
        "net_per_appearance",
    )
