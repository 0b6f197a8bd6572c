"""In-game leader scoring. The logs have no leader labels, so this is a heuristic rather than a trained classifier."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from scoutline.functions.aggregates import sum_columns
from scoutline.operators.kills import (
    ASSISTS_SQL,
    count_credits,
    trade_kills_sql,
    with_kills,
)
from scoutline.operators.outcomes import IS_DECIDED, IS_PISTOL_ROUND, WINNING_PLAYER_IDS
from scoutline.operators.requests import join_requested_players
from scoutline.schemas import SEASON_KEY
from scoutline.sources.scratch import materialize

# Pseudo-count, in rounds, used to smooth each rate towards the global rate.
PRIOR_ROUNDS = 10

# SQL for the ids of the players credited with each metric in a decided round.
_CREDITS = {
    "rounds": "players",
    "pistol_rounds": f"IF({IS_PISTOL_ROUND}, players, NULL)",
    "pistol_wins": f"IF({IS_PISTOL_ROUND}, {WINNING_PLAYER_IDS}, NULL)",
    "other_rounds": f"IF({IS_PISTOL_ROUND}, NULL, players)",
    "other_wins": f"IF({IS_PISTOL_ROUND}, NULL, {WINNING_PLAYER_IDS})",
    "trades": f"{trade_kills_sql()}.avenger_id",
    "assists": ASSISTS_SQL,
    "openings_survived": "array_except(players, slice(kills.victim_id, 1, 1))",
}
# Rates that reflect coordination rather than aim, as (numerator, denominator) columns.
SIGNALS = {
    "pistol_win_rate": ("pistol_wins", "pistol_rounds"),
    "trade_rate": ("trades", "rounds"),
    "assist_rate": ("assists", "rounds"),
    "opening_survival_rate": ("openings_survived", "rounds"),
}


def _smoothed_rate(successes_col: str, trials_col: str, global_totals: Row) -> Column:
    global_rate = (
        global_totals[successes_col] / global_totals[trials_col]
        if global_totals[trials_col]
        else 0.0
    )
    return (F.col(successes_col) + PRIOR_ROUNDS * global_rate) / (
        F.col(trials_col) + PRIOR_ROUNDS
    )


def rank_likely_leaders(requests: DataFrame, rounds: DataFrame) -> DataFrame:
    """Rank each request's players by coordination signals that correlate with winning rounds.

    Each signal is weighted by its correlation with the non-pistol round win rate across all players.
    ``leadership_score`` is the weighted mean of a player's standardized signals in the request's league
    and year, and ``strongest_signal`` is the largest contributor. ``rounds`` must include kill times.
    """
    season_counts = materialize(
        count_credits(with_kills(rounds.filter(IS_DECIDED)), SEASON_KEY, _CREDITS),
        "credits",
    )
    global_totals = season_counts.agg(*sum_columns(*_CREDITS)).first()
    rates = {
        name: _smoothed_rate(*count_cols, global_totals)
        for name, count_cols in SIGNALS.items()
    }

    career_stats = (
        season_counts.groupBy("player_id")
        .agg(*sum_columns(*_CREDITS))
        .withColumns(rates)
    )
    career_stats = career_stats.withColumn(
        "win_rate", _smoothed_rate("other_wins", "other_rounds", global_totals)
    )
    signal_stats = career_stats.selectExpr(
        *(
            f"""struct(avg({name}) AS mean, stddev_pop({name}) AS deviation, nvl(try_divide(
                covar_pop({name}, win_rate), stddev_pop({name}) * stddev_pop(win_rate)), 0) AS weight) AS {name}"""
            for name in SIGNALS
        )
    ).first()
    total_weight = sum(abs(signal.weight) for signal in signal_stats)

    def score_signal(name: str) -> Column:
        mean, stddev, weight = signal_stats[name]
        contribution = (
            (F.col(name) - mean) * (weight / total_weight / stddev)
            if weight
            else F.lit(0.0)
        )
        return F.struct(contribution.alias("points"), F.lit(name).alias("signal"))

    requested_players = (
        join_requested_players(requests, season_counts, SEASON_KEY)
        .groupBy("request_id", "player_id")
        .agg(*sum_columns(*_CREDITS))
    )
    scored = (
        requested_players.withColumns(rates)
        .withColumn("evidence", F.array(*map(score_signal, SIGNALS)))
        .selectExpr(
            "request_id",
            "player_id",
            "rounds",
            *SIGNALS,
            "round(aggregate(evidence.points, 0D, (total, points) -> total + points), 9) AS leadership_score",
            "array_max(evidence).signal AS strongest_signal",
        )
    )
    rank_window = Window.partitionBy("request_id").orderBy(
        F.desc("leadership_score"), F.desc("rounds"), "player_id"
    )
    ranked = scored.withColumn("leader_rank", F.row_number().over(rank_window))
    return ranked.withColumn("is_likely_leader", F.col("leader_rank") == 1)
