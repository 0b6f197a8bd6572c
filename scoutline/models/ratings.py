"""Team and player ratings, adjusted for teammates and opponents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.models.effects import LOGISTIC_LOSS, SQUARED_LOSS, fit_effects
from scoutline.operators.skew import hint_shuffle_join, skew_join
from scoutline.operators.teams import two_team_games
from scoutline.schemas import GAME_KEY
from scoutline.sources.scratch import materialize

IMPACT_PENALTY = 10.0


def fit_team_strengths(stats: DataFrame, tolerance: float = 0.009) -> DataFrame:
    """Fit Bradley-Terry team strengths with a standard normal prior on log-strength.

    The team with more kills wins a game, and a tie counts as half a win. The prior keeps the strengths of
    unbeaten teams finite. ``tolerance`` bounds the error in log-strength.
    """
    matchups = (
        two_team_games(stats)
        .groupBy("team_a", "team_b")
        .agg(
            F.count("*").alias("weight"),
            F.expr("sum(signum(kill_margin) + 1) / 2 AS score_a"),
        )
    )
    terms = matchups.selectExpr(
        "struct(team_a, team_b) AS observation",
        "score_a / weight AS label",
        "weight",
        "stack(2, team_a, 1, score_a, team_b, -1, weight - score_a) AS (entity, sign, score)",
    )
    terms = materialize(terms, "pairings")
    team_totals = terms.groupBy("entity").agg(
        F.sum("weight").alias("games"), F.sum("score").alias("score")
    )
    ratings = fit_effects(terms, LOGISTIC_LOSS, 1.0, tolerance)
    return team_totals.join(ratings, "entity").selectExpr(
        "entity AS team_id", "games", "score", "exp(effect) AS strength"
    )


def fit_player_impacts(stats: DataFrame, tolerance: float = 0.019) -> DataFrame:
    """Fit regularized adjusted plus-minus: each player's contribution to their team's kill margin per game."""
    appearances = skew_join(
        stats.select(*GAME_KEY, "team_id", "player_id"),
        hint_shuffle_join(two_team_games(stats)),
        GAME_KEY,
    )
    terms = appearances.groupBy(*GAME_KEY, "kill_margin", "player_id").agg(
        F.expr("max(int(team_id = team_a)) - max(int(team_id = team_b)) AS sign"),
        F.min("team_id").alias("team_id"),
    )
    terms = terms.select(
        F.struct(GAME_KEY).alias("observation"),
        F.col("kill_margin").cast("double").alias("label"),
        F.lit(1).alias("weight"),
        F.col("player_id").alias("entity"),
        "sign",
        "team_id",
    )
    terms = materialize(terms, "appearances")
    game_counts = terms.groupBy("entity").agg(F.count("*").alias("games"))
    impacts = fit_effects(
        terms, SQUARED_LOSS, IMPACT_PENALTY, tolerance, group="team_id"
    )
    return game_counts.join(hint_shuffle_join(impacts), "entity").selectExpr(
        "entity AS player_id", "games", "effect AS impact"
    )
