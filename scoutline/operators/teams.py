"""Team and lineup aggregations over the game stats. Duplicate rows appended by reruns are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.functions.aggregates import sum_columns
from scoutline.functions.game import net_damage
from scoutline.operators.form import (
    FORM_COLUMNS,
    ranking_order,
    aggregate_form,
    with_rates,
)
from scoutline.operators.master_data import TEAM_KEY, parse_teams, parse_tournaments
from scoutline.operators.ordering import Ordered, top_n_per_group
from scoutline.operators.skew import skew_join
from scoutline.schemas import GAME_KEY, MEASURES, TEAM_SIZE

GAME_TEAM_KEY = [*GAME_KEY, "team_id"]


def aggregate_appearances(stats: DataFrame) -> DataFrame:
    """Aggregate stats to one row per game, team and player, summing over attack and defence."""
    return (
        stats.distinct()
        .groupBy(*GAME_TEAM_KEY, "player_id")
        .agg(*sum_columns(*MEASURES))
    )


def two_team_games(stats: DataFrame) -> DataFrame:
    """Return games with exactly two teams. ``team_a`` is the lower id; margins are ``team_a`` minus ``team_b``."""
    team_totals = (
        stats.distinct()
        .groupBy(GAME_TEAM_KEY)
        .agg(*sum_columns("players_killed", "damage_dealt"))
    )
    margins = {"kill_margin": "players_killed", "damage_margin": "damage_dealt"}
    games = team_totals.groupBy(GAME_KEY).agg(
        F.count("*").alias("teams"),
        F.min("team_id").alias("team_a"),
        F.max("team_id").alias("team_b"),
        *(
            (F.min_by(total, "team_id") - F.max_by(total, "team_id")).alias(name)
            for name, total in margins.items()
        ),
    )
    return games.filter("teams = 2").drop("teams")


def head_to_head(stats: DataFrame) -> DataFrame:
    """Compute the head-to-head record of each pair of opponents by kill margin, as the stats have no winner column."""
    margin = F.col("kill_margin")
    return (
        two_team_games(stats)
        .groupBy("team_a", "team_b")
        .agg(
            F.count("*").alias("games"),
            F.count_if(margin > 0).alias("a_ahead"),
            F.count_if(margin < 0).alias("b_ahead"),
            F.count_if(margin == 0).alias("tied"),
            *sum_columns("kill_margin", "damage_margin"),
            F.max("year").alias("last_year"),
        )
    )


def compute_tournament_standings(
    stats: DataFrame, tournaments: DataFrame, teams: DataFrame
) -> DataFrame:
    """Rank teams by form within each tournament, adding names and each team's player with the most kills."""
    tournament_key = ["league_alias", "tournament_id"]
    entry_key = [*tournament_key, "team_id"]
    deduped_stats = stats.distinct()
    kills = deduped_stats.groupBy(*entry_key, "player_id").agg(
        *sum_columns("players_killed")
    )
    top_players = kills.groupBy(entry_key).agg(
        F.expr("min(struct(-players_killed, player_id)).player_id AS top_player_id")
    )
    team_form = (
        aggregate_form(deduped_stats, entry_key)
        .select(*entry_key, *FORM_COLUMNS)
        .join(top_players, entry_key)
    )
    ranked = (
        Ordered.by_range(team_form, tournament_key, ranking_order("team_id"))
        .with_row_number("place")
        .rows
    )

    tournament_names = (
        parse_tournaments(tournaments)
        .groupBy(tournament_key)
        .agg(F.min("tournament_name").alias("tournament_name"))
    )
    team_names = (
        parse_teams(teams)
        .groupBy(TEAM_KEY)
        .agg(F.min_by("team_name", "file_pos").alias("team_name"))
    )
    standings = skew_join(
        skew_join(ranked, tournament_names, tournament_key, "left"),
        team_names,
        TEAM_KEY,
        "left",
    )
    return standings.select(
        *entry_key,
        "tournament_name",
        "team_name",
        F.col("place").cast("int"),
        *FORM_COLUMNS,
        "top_player_id",
    )


def teammate_pairs(stats: DataFrame) -> DataFrame:
    """Compare each teammate pair's mean combined net damage with the sum of their individual means.

    The self-join is keyed on game and team, so a full lineup yields only ten pairs, all of which are output.
    """
    appearances = aggregate_appearances(stats).select(
        *GAME_TEAM_KEY, "player_id", net_damage().alias("net")
    )
    player_means = appearances.groupBy("player_id").agg(
        (F.sum("net") / F.count("*")).alias("net")
    )

    def with_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {"player_id": f"player_{suffix}", "net": f"net_{suffix}"}
        )

    game_pairs = skew_join(
        with_suffix(appearances, "a"), with_suffix(appearances, "b"), GAME_TEAM_KEY
    ).filter("player_a < player_b")
    pairs = game_pairs.groupBy("player_a", "player_b").agg(
        F.count("*").alias("games_together"),
        F.expr("sum(net_a + net_b) / count(*) AS net_together"),
    )
    for suffix in "ab":
        pairs = skew_join(
            pairs, with_suffix(player_means, suffix), [f"player_{suffix}"]
        )
    return pairs.selectExpr(
        "player_a",
        "player_b",
        "games_together",
        "net_together",
        "net_a + net_b AS net_expected",
    )


def lineup_records(stats: DataFrame) -> DataFrame:
    """Compute form per league for every lineup of exactly five players that a team has fielded."""
    # Cap each group at six players to bound collect_list; a sixth is enough to detect an oversized lineup.
    capped_appearances = top_n_per_group(
        aggregate_appearances(stats),
        GAME_TEAM_KEY,
        ["player_id"],
        TEAM_SIZE + 1,
        "seat_no",
    )
    lineups = capped_appearances.groupBy(GAME_TEAM_KEY).agg(
        F.sort_array(F.collect_list("player_id")).alias("ids"), *sum_columns(*MEASURES)
    )
    totals = (
        lineups.filter(F.size("ids") == TEAM_SIZE)
        .groupBy(
            "league_alias",
            F.array_join(F.col("ids").cast("array<string>"), ",").alias("lineup"),
        )
        .agg(
            F.count_distinct("team_id").alias("teams"),
            F.count("*").alias("games"),
            *sum_columns(*MEASURES),
        )
    )
    return with_rates(totals).select("league_alias", "lineup", "teams", *FORM_COLUMNS)
