"""Data quality checks and reports over the stored stats."""

from pyspark.sql import DataFrame, SparkSession

from scoutline.operators import careers, form, rollups, stats_checks, teams
from scoutline.plans.dataset import Dataset
from scoutline.scouting import with_side_labels
from scoutline.sources.catalog import sketch_table, stats_table


def stored_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stats written by previous loads."""
    return Dataset(spark, data_dir)["stored_stats"]


def partitioned_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored stats to a new table partitioned by league and year, and return that table."""
    data = Dataset(spark, data_dir)
    table = stats_table(spark, data.output("game_stats"))
    table.append(data["stored_stats"])
    return table.read()


def described_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored stats with human-readable side labels."""
    return with_side_labels(stored_stats(spark, data_dir))


def stats_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each stored game for partial writes, duplicates from reruns and mismatched damage totals."""
    return stats_checks.audit_games(stored_stats(spark, data_dir))


def sorted_game_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scoreboard for each game, with rows numbered by ascending damage dealt."""
    return stats_checks.build_scoreboards(stored_stats(spark, data_dir).distinct())


def player_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players in each league by the metric used for team selection."""
    return form.build_leaderboard(stored_stats(spark, data_dir))


def player_trend_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each game's damage as above or below that of the player's previous five games on the same side."""
    return careers.compute_damage_trends(stored_stats(spark, data_dir))


def attack_defence_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's attack and defence stats per season."""
    return careers.attack_defence_split(stored_stats(spark, data_dir))


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each player's team stints from game history: debuts, transfers and moves between leagues."""
    return careers.build_team_stints(stored_stats(spark, data_dir))


def region_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals by region, season and league, without double-counting players who have several regions."""
    data = Dataset(spark, data_dir)
    return rollups.region_season_rollup(data["stored_stats"], data.regions())


def tournament_team_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings of every tournament, with names and each team's top player."""
    data = Dataset(spark, data_dir)
    return teams.compute_tournament_standings(
        data["stored_stats"], data["tournaments"], data["teams"]
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record of every pair of teams that have played each other."""
    return teams.head_to_head(stored_stats(spark, data_dir))


def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each teammate pair's performance together with what their individual averages predict."""
    return teams.teammate_pairs(stored_stats(spark, data_dir))


def lineup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the form of every five-player lineup that has played together."""
    return teams.lineup_records(stored_stats(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per tournament, then merge them to estimate distinct players and games at every rollup level."""
    data = Dataset(spark, data_dir)
    sketches = sketch_table(spark, data.output("sketches"))
    sketches.create(rollups.build_tournament_sketches(data["stored_stats"]))
    return rollups.estimate_distinct_counts(sketches.read())


def approx_damage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of damage dealt per game and side for each season."""
    return rollups.estimate_damage_quantiles(stored_stats(spark, data_dir))
