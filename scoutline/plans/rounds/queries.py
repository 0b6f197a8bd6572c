"""Round-level queries over the logs that pass the quality gate."""

from pyspark.sql import DataFrame, SparkSession

from scoutline.operators import kills, outcomes, requests
from scoutline.operators import win_factors as factors
from scoutline.plans.dataset import Dataset
from scoutline.sources.scratch import materialize


def round_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map, sides, winner and running score of every round."""
    return outcomes.round_results(Dataset(spark, data_dir).accepted_rounds())


def player_map_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stats per season, map, player and side to a partitioned table, and return it."""
    data = Dataset(spark, data_dir)
    return data.publish_map_stats(data.logs()).read()


def player_map_lookup(
    spark: SparkSession, data_dir: str, map_name: str | None = None
) -> DataFrame:
    """Look up each request's players in the ``player_map_stats`` table, optionally filtered to one map."""
    team_requests = Dataset(spark, data_dir)["team_requests"]
    return requests.lookup_map_stats(
        team_requests, player_map_stats(spark, data_dir), map_name
    )


def map_stats_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored stats of each request's players on their best map, to explain its ranking."""
    data = Dataset(spark, data_dir)
    team_requests = data["team_requests"]
    logs = materialize(data.logs(), "logs")
    best_maps = (
        outcomes.rank_lineup_maps(team_requests, logs)
        .filter("map_rank = 1")
        .select("request_id", "map_name")
    )
    return requests.lookup_requested_map_stats(
        team_requests.join(best_maps, "request_id"), data.publish_map_stats(logs).read()
    )


def lineup_best_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank maps by how well each request's players have performed on them."""
    data = Dataset(spark, data_dir)
    return outcomes.rank_lineup_maps(data["team_requests"], data.logs())


def pistol_round_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's performance in pistol rounds with their other rounds."""
    return outcomes.pistol_round_stats(Dataset(spark, data_dir).accepted_rounds())


def opening_duels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first kill of every round and whether the killer's side won the round."""
    return kills.opening_duels(Dataset(spark, data_dir).accepted_rounds())


def trade_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kills that were traded within three seconds."""
    return kills.trade_kills(Dataset(spark, data_dir).accepted_rounds(kill_times=True))


def kills_deaths_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kills, deaths and assists per season and player."""
    return kills.kills_deaths_assists(Dataset(spark, data_dir).accepted_rounds())


def friendly_fire_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each player's damage by target: enemies, teammates or self."""
    return kills.friendly_fire(Dataset(spark, data_dir).accepted_rounds())


def win_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate pistol rounds, opening kills, trades, kills and damage with winning a game, per season."""
    return factors.compute_win_factors(Dataset(spark, data_dir).rounds(kill_times=True))
