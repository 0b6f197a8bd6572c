"""Queries that parse, join and validate the master data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.functions.people import player_is_active
from scoutline.operators import master_data
from scoutline.plans.dataset import Dataset
from scoutline.sources.catalog import read_regions


def _with_game_counts(tournaments: DataFrame, stats: DataFrame) -> DataFrame:
    tournament_key = ["league_alias", "tournament_id"]
    game_counts = stats.groupBy(tournament_key).agg(
        F.count_distinct("esports_game_id").alias("games")
    )
    return (
        tournaments.join(game_counts, tournament_key, "left")
        .select(*tournaments.columns, "games")
        .fillna({"games": 0})
    )


def league_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league record with an integer id and the number of teams that have it as their home league."""
    data = Dataset(spark, data_dir)
    teams_by_league = master_data.parse_teams(data["teams"]).groupBy(
        master_data.LEAGUE_KEY
    )
    team_counts = teams_by_league.agg(F.count_distinct("team_id").alias("teams"))
    return (
        master_data.parse_leagues(data["leagues"])
        .join(team_counts, master_data.LEAGUE_KEY, "left")
        .fillna({"teams": 0})
    )


def tournament_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tournament record with integer ids and its number of stored games."""
    data = Dataset(spark, data_dir)
    return _with_game_counts(
        master_data.parse_tournaments(data["tournaments"]), data["stored_stats"]
    )


def typed_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team record with integer ids and its position in the source file."""
    return master_data.parse_teams(Dataset(spark, data_dir)["teams"])


def typed_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player record with integer ids, full name and active flag."""
    return master_data.parse_players(Dataset(spark, data_dir)["players"])


def player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player records by player id and full name."""
    return (
        typed_players(spark, data_dir)
        .groupBy("player_id", "player_name")
        .agg(F.count("*").alias("records"))
    )


def player_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player records by league folder and status, flagging the statuses treated as active."""
    is_active = player_is_active("status").alias("player_is_active")
    players = Dataset(spark, data_dir)["players"]
    return players.groupBy("league_alias", "status", is_active).agg(
        F.count("*").alias("records")
    )


def dedupe_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate teams by folder, league and team id, keeping the first name listed."""
    return master_data.dedupe_teams(Dataset(spark, data_dir)["teams"])


def dedupe_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate the player records."""
    return master_data.dedupe_players(Dataset(spark, data_dir)["players"])


def league_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join leagues to their tournaments and add each tournament's number of stored games."""
    data = Dataset(spark, data_dir)
    return _with_game_counts(
        master_data.join_league_tournaments(data["leagues"], data["tournaments"]),
        data["stored_stats"],
    )


def league_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each league to every combination of its tournaments and teams."""
    data = Dataset(spark, data_dir)
    return master_data.join_league_teams(
        data["leagues"], data["tournaments"], data["teams"]
    )


def league_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalised master table: ``league_teams`` joined to each team's players."""
    data = Dataset(spark, data_dir)
    return master_data.build_master_table(
        data["leagues"], data["tournaments"], data["teams"], data["players"]
    )


def folder_player_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct regions of each player within each league folder."""
    data = Dataset(spark, data_dir)
    return master_data.get_player_regions_by_folder(
        data["leagues"], data["teams"], data["players"]
    )


def player_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (region, player) pairs from all folders, without deduplicating across folders."""
    return Dataset(spark, data_dir).regions()


def written_player_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the region table and return its rows as stored."""
    return Dataset(spark, data_dir).publish_regions().read()


def served_player_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated view of the region table that lookups use."""
    return read_regions(Dataset(spark, data_dir).publish_regions())


def master_data_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tournaments, teams and players that have no id or would be dropped by the master data joins."""
    data = Dataset(spark, data_dir)
    return master_data.find_orphan_records(
        data["leagues"], data["tournaments"], data["teams"], data["players"]
    )


def home_team_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose latest game conflicts with the master data, meaning their region may be wrong."""
    data = Dataset(spark, data_dir)
    return master_data.home_team_mismatches(data["stored_stats"], data["players"])
