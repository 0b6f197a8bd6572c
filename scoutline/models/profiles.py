"""Numeric feature profiles for comparing players."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.operators.form import aggregate_form
from scoutline.sources.scratch import materialize

MIN_GAMES = 5

_TOTALS = {
    "attack_kills": "attack_kills",
    "defence_kills": "players_killed - attack_kills",
    "dealt": "damage_dealt",
    "taken": "damage_taken",
}
PROFILE_COLUMNS = list(_TOTALS)


def build_player_profiles(stats: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Return ``games`` and four per-game features for players with at least ``min_games``, z-scored across those players."""
    eligible_players = aggregate_form(stats.distinct(), ["player_id"]).filter(
        F.col("games") >= min_games
    )
    rates = [f"({total}) / games AS {name}" for name, total in _TOTALS.items()]
    players = materialize(
        eligible_players.selectExpr("player_id", "games", *rates), "profiles"
    )
    moments = players.select(
        [F.struct(F.avg(name), F.stddev_pop(name)) for name in PROFILE_COLUMNS]
    ).first()
    return players.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.col(name) * 0.0
            for name, (mean, stddev) in zip(PROFILE_COLUMNS, moments)
        }
    )
