"""Definitions of the tables shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from scoutline.schemas import (
    GAME_STATS_SCHEMA,
    LOG_FIELDS,
    MAPPING_FIELDS,
    MEASURE_FIELDS,
    PLAYER_REGIONS_SCHEMA,
    SEASON_KEY,
)
from scoutline.sources.table import Table


def stats_table(spark: SparkSession, path: str, table_format: str = "parquet") -> Table:
    """Return the table that loads append complete games to, sorted by game and damage dealt."""
    sort_columns = ["esports_game_id", "damage_dealt"]
    return Table(
        spark,
        path,
        GAME_STATS_SCHEMA,
        SEASON_KEY,
        sort_by=sort_columns,
        format=table_format,
    )


def serving_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> Table:
    """Return the compacted stats table used for lookups, sorted by player."""
    return Table(
        spark,
        path,
        GAME_STATS_SCHEMA,
        SEASON_KEY,
        sort_by=["player_id", "esports_game_id"],
        format=table_format,
    )


def region_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> Table:
    return Table(
        spark, path, PLAYER_REGIONS_SCHEMA, sort_by=["player_id"], format=table_format
    )


def read_regions(table: Table) -> DataFrame:
    """Read and deduplicate the (region, player) pairs, since several league folders may list the same pair."""
    return table.read().distinct()


def rejected_mappings_table(spark: SparkSession, reports_dir: str) -> Table:
    """Return the table of mapping records rejected by loads, with their raw fields and rejection reason."""
    return Table(
        spark, f"{reports_dir}/rejected_mappings", f"{MAPPING_FIELDS}, reason string"
    )


def skipped_games_table(spark: SparkSession, reports_dir: str) -> Table:
    """Return the table of mapped games skipped by a load, with their status."""
    return Table(spark, f"{reports_dir}/skipped_games", f"{LOG_FIELDS}, status string")


def map_stats_table(spark: SparkSession, path: str) -> Table:
    """Return the table of totals per season, map, player and side."""
    schema = (
        "league_alias string, year int, map_name string, player_id bigint, team_mode string, "
        f"games bigint, {MEASURE_FIELDS}"
    )
    return Table(spark, path, schema, SEASON_KEY, sort_by=["player_id"])


def sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the table of mergeable player and game sketches, with one row per season and tournament."""
    schema = "league_alias string, year int, tournament_id bigint, row_count bigint, players binary, games binary"
    return Table(spark, path, schema)
