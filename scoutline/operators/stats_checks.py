"""Per-game data quality checks and scoreboards for the stats table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.functions.game import net_damage
from scoutline.operators.ordering import Ordered
from scoutline.schemas import GAME_KEY, ROWS_PER_GAME, STATS_COLUMNS

SCOREBOARD_ORDER = [
    "damage_dealt",
    "player_id",
    "team_mode",
    "team_id",
    "tournament_id",
    "damage_taken",
    "players_killed",
]


def count_duplicates(stats: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count as ``copies``."""
    return stats.groupBy(STATS_COLUMNS).agg(F.count("*").alias("copies"))


def audit_games(stats: DataFrame) -> DataFrame:
    """Classify each game as ``short``, ``excess``, ``repeated``, ``unbalanced`` or ``ok``, with supporting metrics."""
    games = (
        count_duplicates(stats)
        .groupBy(GAME_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct("team_id").alias("teams"),
            F.count_distinct("player_id").alias("players"),
            F.sum(net_damage()).alias("damage_gap"),
        )
    )
    distinct_rows = F.col("distinct_rows")
    status = (
        F.when(distinct_rows < ROWS_PER_GAME, "short")
        .when(distinct_rows > ROWS_PER_GAME, "excess")
        .when(distinct_rows < F.col("row_count"), "repeated")
        .when(F.col("damage_gap") != 0, "unbalanced")
        .otherwise("ok")
    )
    return games.withColumn("status", status)


def build_scoreboards(stats: DataFrame, game_key: list[str] = GAME_KEY) -> DataFrame:
    """Add a ``place`` column that numbers each game's rows by ascending damage dealt."""
    ranked = (
        Ordered.by_range(stats, game_key, SCOREBOARD_ORDER)
        .with_row_number("place")
        .rows
    )
    return ranked.select(*stats.columns, F.col("place").cast("int"))
