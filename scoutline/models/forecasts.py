"""Forecasts for the latest season, trained on earlier seasons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.functions.game import ATTACK
from scoutline.operators.kills import team_on_side_sql, with_opening_kill
from scoutline.operators.skew import skew_join
from scoutline.schemas import GAME_KEY, ROUND_KEY
from scoutline.sources.scratch import materialize

# (grouping keys, prior weight) pairs from coarsest to finest. The weight is the coarser estimate's pseudo-count.
ShrinkageLevels = Sequence[tuple[list[str], float]]
KILL_LEVELS: ShrinkageLevels = [
    (["league_alias"], 50),
    (["team_id"], 50),
    (["player_id"], 2),
]
ROUND_LEVELS: ShrinkageLevels = [
    (["killer_side"], 10),
    (["killer_side", "map_name"], 100),
]


def with_shrinkage_estimate(
    train_df: DataFrame,
    test_df: DataFrame,
    label_col: str,
    prior: float,
    levels: ShrinkageLevels,
) -> DataFrame:
    """Add an ``estimate`` of ``label_col`` to ``test_df`` by hierarchical shrinkage of the group means in ``train_df``.

    Each level blends the current estimate with its group mean, giving more weight to groups with more
    observations. An unseen group leaves the estimate unchanged.
    """
    predictions = test_df.withColumn("estimate", F.lit(float(prior)))
    for keys, prior_weight in levels:
        group_stats = train_df.groupBy(keys).agg(
            F.sum(F.col(label_col).cast("bigint")).alias("total"),
            F.count("*").alias("seen"),
        )
        estimate = F.expr(
            f"(nvl(total, 0) + {prior_weight} * estimate) / (nvl(seen, 0) + {prior_weight})"
        )
        predictions = (
            skew_join(predictions, group_stats, keys, "left")
            .withColumn("estimate", estimate)
            .drop("total", "seen")
        )
    return predictions


def _split_by_season(
    df: DataFrame, label_col: str
) -> tuple[DataFrame, DataFrame, int, int]:
    """Return the training set (earlier years), test set (latest year), training label sum and training row count."""
    df = materialize(df, "examples")
    yearly_stats = sorted(
        df.groupBy("year")
        .agg(F.sum(F.col(label_col).cast("bigint")), F.count("*"))
        .collect()
    )
    is_latest = F.col("year").isin([year for year, _, _ in yearly_stats[-1:]])
    label_sum, row_count = (sum(row[i] for row in yearly_stats[:-1]) for i in (1, 2))
    return df.filter(~is_latest), df.filter(is_latest), label_sum, row_count


def forecast_kills(stats: DataFrame) -> DataFrame:
    """Predict each player's kills in every game of the latest year from league, team and player history."""
    player_games = (
        stats.distinct()
        .groupBy(*GAME_KEY, "player_id")
        .agg(
            F.sum("players_killed").alias("actual_kills"),
            F.min("team_id").alias("team_id"),
        )
    )
    train_df, test_df, total_kills, num_appearances = _split_by_season(
        player_games, "actual_kills"
    )
    predictions = with_shrinkage_estimate(
        train_df,
        test_df,
        "actual_kills",
        total_kills / max(num_appearances, 1),
        KILL_LEVELS,
    )
    return predictions.selectExpr(
        *GAME_KEY,
        "player_id",
        "actual_kills",
        "greatest(estimate, 0) AS predicted_kills",
    )


def forecast_round_wins(rounds: DataFrame) -> DataFrame:
    """Predict the attackers' win probability in each decided round of the latest year from the opening kill and map."""
    examples = with_opening_kill(
        rounds.filter("winning_team_id IS NOT NULL")
    ).selectExpr(
        *ROUND_KEY,
        "killer_side",
        "map_name",
        f"winning_team_id <=> {team_on_side_sql(ATTACK)} AS attackers_won",
    )
    train_df, test_df, num_wins, num_rounds = _split_by_season(
        examples, "attackers_won"
    )
    predictions = with_shrinkage_estimate(
        train_df,
        test_df,
        "attackers_won",
        (num_wins + 1) / (num_rounds + 2),
        ROUND_LEVELS,
    )
    return predictions.select(
        *ROUND_KEY, "attackers_won", F.col("estimate").alias("win_probability")
    )
