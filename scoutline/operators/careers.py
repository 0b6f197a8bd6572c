"""Player career analytics: damage trends, team stints, attack/defence splits and record history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.functions.aggregates import sum_columns
from scoutline.functions.game import is_attacking, team_role
from scoutline.functions.ids import parse_id
from scoutline.functions.people import player_is_active
from scoutline.functions.times import parse_utc_seconds
from scoutline.operators.ordering import Ordered
from scoutline.schemas import MEASURES, SEASON_KEY

TREND_GAMES = 5


def compute_damage_trends(
    stats: DataFrame, prior_games: int = TREND_GAMES
) -> DataFrame:
    """Compare a player's damage per game and side with their trailing average over previous games on that side."""
    partition_cols = ["league_alias", "player_id", "team_role"]
    order_cols = ["year", "esports_game_id"]
    games = (
        stats.distinct()
        .withColumn("team_role", team_role())
        .groupBy(*partition_cols, *order_cols)
        .agg(*sum_columns("damage_dealt"))
    )
    with_prior = Ordered.by_range(games, partition_cols, order_cols).with_previous(
        "prior", F.col("damage_dealt"), prior_games
    )
    # Compare integer totals so that rounding errors cannot turn a tie into a trend.
    scaled_delta = F.col("damage_dealt") * F.col("prior_games") - F.col("prior_total")
    trend = (
        F.when(F.col("prior_games") == 0, "first game")
        .when(scaled_delta > 0, "rising")
        .when(scaled_delta < 0, "falling")
        .otherwise("steady")
    )
    totals = with_prior.rows.selectExpr(
        "*",
        "size(prior) AS prior_games",
        "aggregate(prior, 0L, (total, damage) -> total + damage) AS prior_total",
    )
    prior_mean = F.try_divide("prior_total", "prior_games").alias("prior_mean")
    return totals.select(
        *partition_cols,
        *order_cols,
        "damage_dealt",
        "prior_games",
        prior_mean,
        trend.alias("trend"),
    )


def _with_run_numbers(ordered: Ordered, state: Column, output_col: str) -> DataFrame:
    """Number consecutive runs of equal ``state`` from 1 (gaps and islands); ``before`` holds the previous row's state."""
    previous_state = F.get("previous", 0)
    starts_run = (~state.eqNullSafe(previous_state)).cast("int")
    numbered = (
        ordered.with_previous("previous", state)
        .with_running_total(output_col, starts_run)
        .rows
    )
    return numbered.withColumns(
        {"before": previous_state, "starts_run": starts_run == 1}
    ).drop("previous")


def build_team_stints(stats: DataFrame) -> DataFrame:
    """Group each player's consecutive games for the same team and league into stints, labelled by arrival type."""
    order_cols = ["year", "esports_game_id", "league_alias", "team_id"]
    games = Ordered.by_range(
        stats.select("player_id", *order_cols).distinct(), ["player_id"], order_cols
    )
    game_sort_key = F.struct("year", "esports_game_id")
    stints = (
        _with_run_numbers(games, F.struct("league_alias", "team_id"), "spell_no")
        .groupBy(
            "player_id",
            F.col("spell_no").cast("int").alias("spell_no"),
            "league_alias",
            "team_id",
        )
        .agg(
            F.count("*").alias("games"),
            F.min(game_sort_key)["esports_game_id"].alias("first_game_id"),
            F.max(game_sort_key)["esports_game_id"].alias("last_game_id"),
            F.expr("max(before) FILTER (WHERE starts_run) AS before"),
        )
    )
    arrival_type = (
        F.when(F.isnull("before"), "debut")
        .when(F.col("before.league_alias") != F.col("league_alias"), "league_move")
        .otherwise("transfer")
    )
    return stints.withColumns(
        {"arrival": arrival_type, "previous_team_id": F.col("before.team_id")}
    ).drop("before")


def attack_defence_split(stats: DataFrame) -> DataFrame:
    """Compute per-game averages by player and season, pivoted into attack and defence columns."""
    player_season_key = [*SEASON_KEY, "player_id"]
    side_totals = (
        stats.distinct()
        .groupBy(*player_season_key, "esports_game_id", is_attacking().alias("attacks"))
        .agg(*sum_columns(*MEASURES))
    )
    agg_exprs = []
    for side, condition in [("attack", "attacks"), ("defence", "NOT attacks")]:
        agg_exprs.append(f"count_if({condition}) AS {side}_games")
        for name, measure in [
            ("kills", "players_killed"),
            ("dealt", "damage_dealt"),
            ("taken", "damage_taken"),
        ]:
            total_sql = f"sum({measure}) FILTER (WHERE {condition})"
            agg_exprs.append(
                f"try_divide({total_sql}, count_if({condition})) AS {side}_{name}"
            )
    agg_exprs.append(
        "try_divide(sum(IF(attacks, players_killed, 0)), sum(players_killed)) AS attack_kill_share"
    )
    return side_totals.groupBy(player_season_key).agg(*map(F.expr, agg_exprs))


def find_invalid_player_records(players: DataFrame) -> DataFrame:
    """Return records with an invalid id or timestamp, with ``reason`` set to ``bad_id`` or ``bad_time``."""
    reason = F.when(parse_id("id").isNull(), "bad_id").when(
        parse_utc_seconds(F.col("updated_at")).isNull(), "bad_time"
    )
    return players.withColumn("reason", reason).filter(F.isnotnull("reason"))


def extract_player_states(players: DataFrame) -> DataFrame:
    """Parse each valid player record into a timestamped snapshot of the player's team and active flag."""
    return players.select(
        parse_id("id").alias("player_id"),
        parse_utc_seconds(F.col("updated_at")).alias("updated_at"),
        parse_id("home_team_id").alias("team_id"),
        player_is_active("status").alias("player_is_active"),
    ).dropna(subset=["player_id", "updated_at"])


def build_player_periods(states: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each player's team and active flag.

    States with the same timestamp are deduplicated by preferring the highest team id, then the active state.
    """
    deduplicated = states.groupBy("player_id", "updated_at").agg(
        F.expr("max(struct(team_id, player_is_active)) AS state")
    )
    numbered = _with_run_numbers(
        Ordered.by_range(deduplicated, ["player_id"], ["updated_at"]),
        F.col("state"),
        "period_no",
    )
    # Each state change opens a new period and closes the previous one.
    boundaries = numbered.filter("starts_run").selectExpr(
        "player_id",
        "updated_at",
        "state",
        "stack(2, period_no, true, period_no - 1, false) AS (period_no, opens)",
    )
    periods = (
        boundaries.filter("period_no > 0")
        .groupBy("player_id", "period_no")
        .agg(
            F.expr("max(updated_at) FILTER (WHERE opens) AS valid_from"),
            F.expr("max(updated_at) FILTER (WHERE NOT opens) AS valid_to"),
            F.expr("max(state) FILTER (WHERE opens) AS state"),
        )
    )
    return periods.selectExpr(
        "player_id",
        "valid_from",
        "valid_to",
        "state.*",
        "valid_to IS NULL AS is_current",
    )
