"""Master data for leagues, tournaments, teams and players. Records are joined only within their league folder."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.functions.ids import parse_id
from scoutline.functions.people import player_is_active, player_name
from scoutline.operators.skew import skew_join

LEAGUE_KEY = ["league_alias", "league_id"]
TEAM_KEY = ["league_alias", "team_id"]

ID_FIELDS = {
    "leagues": ["league_id"],
    "tournaments": ["id", "league_id"],
    "teams": ["id", "home_league_id"],
    "players": ["id", "home_team_id"],
}


def parse_leagues(leagues: DataFrame) -> DataFrame:
    return leagues.select(
        "league_alias",
        parse_id("league_id").alias("league_id"),
        F.col("name").alias("league_name"),
        F.col("region").alias("league_region"),
    )


def parse_tournaments(tournaments: DataFrame) -> DataFrame:
    return tournaments.select(
        "league_alias",
        parse_id("league_id").alias("league_id"),
        parse_id("id").alias("tournament_id"),
        F.col("name").alias("tournament_name"),
        F.col("status").alias("tournament_status"),
        F.col("time_zone").alias("tournament_tz"),
    )


def parse_teams(teams: DataFrame) -> DataFrame:
    return teams.select(
        "league_alias",
        parse_id("home_league_id").alias("league_id"),
        parse_id("id").alias("team_id"),
        F.col("name").alias("team_name"),
        "file_pos",
    )


def parse_players(players: DataFrame) -> DataFrame:
    return players.select(
        "league_alias",
        parse_id("id").alias("player_id"),
        parse_id("home_team_id").alias("team_id"),
        F.col("handle").alias("player_handle"),
        player_name("first_name", "last_name").alias("player_name"),
        player_is_active("status").alias("player_is_active"),
    )


def dedupe_teams(teams: DataFrame) -> DataFrame:
    """Deduplicate teams by folder, league and team id, keeping the first name in file order even if it is null."""
    first_team_name = F.min_by("team_name", "file_pos").alias("team_name")
    return (
        parse_teams(teams)
        .groupBy(*LEAGUE_KEY, "team_id")
        .agg(first_team_name, F.count("*").alias("records"))
    )


def dedupe_players(players: DataFrame) -> DataFrame:
    """Parse and deduplicate player records. A player listed under two teams keeps a row for each."""
    return parse_players(players).distinct()


def join_league_tournaments(leagues: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Left join leagues to their tournaments, keeping leagues that have none."""
    return skew_join(
        parse_leagues(leagues), parse_tournaments(tournaments), LEAGUE_KEY, "left"
    )


def join_league_teams(
    leagues: DataFrame, tournaments: DataFrame, teams: DataFrame
) -> DataFrame:
    """Join the output of ``join_league_tournaments`` to each league's teams."""
    return skew_join(
        join_league_tournaments(leagues, tournaments),
        dedupe_teams(teams).drop("records"),
        LEAGUE_KEY,
    )


def build_master_table(
    leagues: DataFrame, tournaments: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Build a denormalized table with one row per league, tournament, team and player.

    The tournament join fans out the rows, so it runs last to avoid shuffling the expanded result.
    """
    team_players = skew_join(
        dedupe_teams(teams).drop("records"), dedupe_players(players), TEAM_KEY
    )
    return skew_join(
        join_league_tournaments(leagues, tournaments), team_players, LEAGUE_KEY
    )


def get_player_regions_by_folder(
    leagues: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Return each player's distinct regions per folder. Tournaments do not affect the result."""
    regions = parse_leagues(leagues).select(*LEAGUE_KEY, "league_region").distinct()
    team_leagues = parse_teams(teams).select(*LEAGUE_KEY, "team_id").distinct()
    members = parse_players(players).select(*TEAM_KEY, "player_id")
    player_regions = skew_join(
        members, skew_join(team_leagues, regions, LEAGUE_KEY), TEAM_KEY
    )
    return player_regions.select(
        "league_alias", "league_region", "player_id"
    ).distinct()


def player_regions(
    leagues: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the region table rows. Region and player pairs are not deduplicated across folders."""
    return get_player_regions_by_folder(leagues, teams, players).drop("league_alias")


def count_invalid_ids(records_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    """Count non-null ids that do not parse as integers, per folder, entity, field and raw value."""

    def unpivot_ids(entity: str) -> DataFrame:
        unpivoted = records_by_entity[entity].unpivot(
            "league_alias", ID_FIELDS[entity], "field", "text"
        )
        return unpivoted.withColumn("entity", F.lit(entity))

    raw_ids = reduce(DataFrame.unionByName, map(unpivot_ids, records_by_entity))
    invalid = raw_ids.filter(F.isnotnull("text") & parse_id("text").isNull())
    return invalid.groupBy("league_alias", "entity", "field", "text").agg(
        F.count("*").alias("records")
    )


def find_orphan_records(
    leagues: DataFrame, tournaments: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Find records that fail referential integrity: ``no_id``, ``no_parent``, ``unknown_parent`` or ``other_folder``."""

    def select_foreign_keys(records: DataFrame, entity: str, parent: str) -> DataFrame:
        return records.selectExpr(
            "league_alias",
            f"'{entity}' AS entity",
            f"{entity}_id AS record_id",
            f"'{parent}' AS parent",
            f"{parent}_id AS parent_id",
        )

    def select_parent_keys(records: DataFrame, entity: str) -> DataFrame:
        return records.selectExpr(
            f"'{entity}' AS parent", f"{entity}_id AS parent_id", "league_alias"
        )

    children = (
        select_foreign_keys(parse_tournaments(tournaments), "tournament", "league")
        .union(select_foreign_keys(parse_teams(teams), "team", "league"))
        .union(select_foreign_keys(parse_players(players), "player", "team"))
    )
    child_counts = children.groupBy(children.columns).agg(F.count("*").alias("records"))
    parents = select_parent_keys(parse_leagues(leagues), "league").union(
        select_parent_keys(parse_teams(teams), "team")
    )
    parent_folders = parents.groupBy("parent", "parent_id").agg(
        F.collect_set("league_alias").alias("folders")
    )
    problem = (
        F.when(F.isnull("record_id"), "no_id")
        .when(F.isnull("parent_id"), "no_parent")
        .when(F.isnull("folders"), "unknown_parent")
        .when(~F.array_contains("folders", F.col("league_alias")), "other_folder")
    )
    return (
        skew_join(child_counts, parent_folders, ["parent", "parent_id"], "left")
        .select(
            "league_alias",
            "entity",
            "record_id",
            "parent_id",
            problem.alias("problem"),
            "records",
        )
        .filter(F.isnotnull("problem"))
    )


def home_team_mismatches(stats: DataFrame, players: DataFrame) -> DataFrame:
    """Find players missing from master data (``unlisted``) or whose latest team is not a home team (``other_team``)."""
    latest = F.expr(
        "max(struct(year AS last_year, esports_game_id AS last_game_id, team_id AS last_team_id))"
    )
    last_games = (
        stats.groupBy("player_id")
        .agg(latest.alias("latest"))
        .select("player_id", "latest.*")
    )
    player_teams = parse_players(players).select("player_id", "team_id").distinct()
    team_counts = player_teams.groupBy("player_id").agg(
        F.count("team_id").alias("listed_teams")
    )
    home_teams = player_teams.withColumnRenamed("team_id", "last_team_id")
    mismatches = last_games.join(
        home_teams, ["player_id", "last_team_id"], "left_anti"
    ).join(team_counts, "player_id", "left")
    problem = (
        F.when(F.isnull("listed_teams"), "unlisted")
        .otherwise("other_team")
        .alias("problem")
    )
    return mismatches.select(*last_games.columns, "listed_teams", problem).fillna(
        {"listed_teams": 0}
    )
