"""Models fitted to the stored stats or to the feed."""

from pyspark.sql import DataFrame, SparkSession

from scoutline.models import (
    components,
    forecasts,
    leadership,
    neighbours,
    pagerank,
    ratings,
    styles,
)
from scoutline.models.profiles import build_player_profiles
from scoutline.operators.kills import count_kill_pairs
from scoutline.plans.dataset import Dataset


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a strength rating for each team, adjusted for opponent strength."""
    return ratings.fit_team_strengths(Dataset(spark, data_dir)["stored_stats"])


def player_impact_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's contribution to the kill margin, controlling for teammates and opponents."""
    return ratings.fit_player_impacts(Dataset(spark, data_dir)["stored_stats"])


def duel_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by PageRank on the kill graph, so kills of strong players carry more weight."""
    return pagerank.compute_duel_pagerank(
        count_kill_pairs(Dataset(spark, data_dir).accepted_rounds())
    )


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph that links players who shared a lineup."""
    return components.find_teammate_components(Dataset(spark, data_dir)["stored_stats"])


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each established player by stats profile."""
    return neighbours.find_similar_players(
        build_player_profiles(Dataset(spark, data_dir)["stored_stats"])
    )


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster established players into four play styles based on their stats."""
    return styles.cluster_play_styles(
        build_player_profiles(Dataset(spark, data_dir)["stored_stats"])
    )


def kills_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual kills for every appearance in the latest year."""
    return forecasts.forecast_kills(Dataset(spark, data_dir)["stored_stats"])


def round_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the attackers' win probability after the first kill, for each round in the latest year."""
    return forecasts.forecast_round_wins(Dataset(spark, data_dir).accepted_rounds())


def leadership_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leadership indicators for each request's players and identify the likely leader."""
    data = Dataset(spark, data_dir)
    return leadership.rank_likely_leaders(
        data["team_requests"], data.accepted_rounds(kill_times=True)
    )
