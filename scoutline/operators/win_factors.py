"""Correlate team metrics with winning a game, to validate the metrics used to select players and leaders.

Rounds are aggregated to teams, teams to games and games to seasons. Every step uses partial aggregation
and there are no joins, so a very large log is spread across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.operators.kills import trade_kills_sql, with_kills
from scoutline.operators.outcomes import IS_PISTOL_ROUND
from scoutline.operators.quality import is_accepted, summarise_logs, explode_summaries
from scoutline.schemas import LOG_KEY, SEASON_KEY
from scoutline.sources.scratch import materialize

FACTORS = ["pistol_rounds", "opening_kills", "trades", "kills", "damage"]


def _count_team_players_sql(players_col: str) -> str:
    """Build SQL counting the ids in ``players_col`` on team ``team_id``. A player on two teams counts for the lower id."""
    return f"size(filter({players_col}, id -> array_min(filter(roster, seat -> seat.player_id = id).team_id) = team_id))"


def _compute_round_team_totals(rounds: DataFrame) -> DataFrame:
    """Return one row per round and team, for teams on the round's roster or recorded as its winner."""
    round_teams = with_kills(rounds).selectExpr(
        *LOG_KEY,
        "round_num",
        "roster",
        "winning_team_id",
        "slice(kills.killer_id, 1, 1) AS openers",
        f"{trade_kills_sql()}.avenger_id AS avengers",
    )
    round_teams = round_teams.selectExpr(
        "*",
        "explode(array_union(nvl(roster.team_id, array()), array(winning_team_id))) team_id",
    )
    return round_teams.filter("team_id IS NOT NULL").selectExpr(
        *LOG_KEY,
        "team_id",
        "array_contains(roster.team_id, team_id) AS listed",
        "round_num IS NULL AS won",
        f"int({IS_PISTOL_ROUND} AND roster IS NOT NULL AND winning_team_id = team_id) AS pistol_rounds",
        f"IF(roster IS NULL, 0, {_count_team_players_sql('openers')}) AS opening_kills",
        f"IF(roster IS NULL, 0, {_count_team_players_sql('avengers')}) AS trades",
    )


def get_decided_games(rounds: DataFrame) -> DataFrame:
    """Return the accepted logs that have exactly two teams, one of which won.

    ``winner`` and ``loser`` hold each team's ``FACTORS`` totals as decimals, since team damage can overflow
    64 bits even when per-player damage does not. ``rounds`` must come from ``aggregate_feed_rounds`` with kill times.
    """
    rounds = materialize(rounds, "rounds")
    stats = explode_summaries(summarise_logs(rounds).filter(is_accepted()))
    stats = stats.selectExpr(
        *LOG_KEY,
        "team_id",
        "true AS accepted",
        "players_killed AS kills",
        "damage_dealt AS damage",
    )
    totals = [
        F.coalesce(F.sum(F.col(factor).cast("decimal(20, 0)")), F.lit(0))
        for factor in FACTORS
    ]
    teams = (
        _compute_round_team_totals(rounds)
        .unionByName(stats, allowMissingColumns=True)
        .groupBy(*LOG_KEY, "team_id")
        .agg(
            *(
                F.expr(f"bool_or({flag} IS TRUE) AS {flag}")
                for flag in ["listed", "won", "accepted"]
            ),
            F.array(*totals).alias("totals"),
        )
    )
    games = (
        teams.filter("listed")
        .groupBy(LOG_KEY)
        .agg(
            F.expr("bool_or(accepted) AND count(*) = 2 AND bool_or(won) AS decided"),
            F.expr("max(totals) FILTER (WHERE won) AS winner"),
            F.expr("max(totals) FILTER (WHERE NOT won) AS loser"),
        )
    )
    return games.filter("decided").drop("decided")


def compute_win_factors(rounds: DataFrame) -> DataFrame:
    """Compute how often and by how much the winners in ``get_decided_games`` led, per season and factor.

    ``correlation`` is the Pearson correlation between a team's total and winning, or null if all totals are equal.
    Exactly half of the teams win, so it reduces to half the mean lead divided by the standard deviation of the totals.
    """
    exploded_factors = F.inline(
        F.arrays_zip(F.lit(FACTORS).alias("factor"), "winner", "loser")
    )
    games = get_decided_games(rounds).select(*SEASON_KEY, exploded_factors)
    teams = games.selectExpr(
        "*",
        "winner - loser AS lead",
        "stack(2, true, winner, false, loser) AS (won, total)",
    )
    factor_stats = teams.groupBy(*SEASON_KEY, "factor").agg(
        F.expr("count_if(won) AS games"),
        F.expr("count_if(won AND lead > 0) AS winner_ahead"),
        F.expr("count_if(won AND lead < 0) AS loser_ahead"),
        F.expr("double(sum(lead)) / count(*) AS mean_lead"),
        F.expr("IF(min(total) < max(total), stddev_pop(total), NULL) AS spread"),
    )
    return factor_stats.withColumn(
        "correlation", F.expr("round(try_divide(mean_lead, 2 * spread), 9)")
    ).drop("spread")
