"""Intermediate steps of the match load, for tracing an unexpected total back to its source events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.functions.game import team_mode
from scoutline.functions.ids import parse_id
from scoutline.operators import hits, quality, rosters
from scoutline.operators.events import is_signal, parse_events, parse_events_named
from scoutline.operators.mappings import parse_mappings
from scoutline.operators.stats_checks import build_scoreboards
from scoutline.plans.dataset import Dataset
from scoutline.plans.matches.queries import damage_hits, round_roster
from scoutline.schemas import CONFIGURATION, HIT, LOG_KEY, MAPPING_KEY, ROUND_KEY

_EVENT_KEY = [*LOG_KEY, "event_pos"]


def mapped_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid mapping records to one row per slot, with the slot and its global id as integers."""
    records = parse_mappings(Dataset(spark, data_dir)["game_mappings"])
    slot_maps = records.unpivot(
        ["league_alias", "file_pos"],
        ["team_slots", "player_slots"],
        "slot_map",
        "slots",
    )
    return slot_maps.select(
        "league_alias",
        "file_pos",
        "slot_map",
        F.explode("slots").alias("slot", "global_id"),
    )


def mapping_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the game and tournament ids of each mapping record as integers; invalid ids become null."""
    id_columns = [
        parse_id(name).alias(name) for name in ["esports_game_id", "tournament_id"]
    ]
    return Dataset(spark, data_dir)["game_mappings"].select(
        "league_alias", "file_pos", *id_columns
    )


def mapped_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join valid mappings to their feed logs; the year and event count are null if no log matches."""
    data = Dataset(spark, data_dir)
    event_counts = (
        data["game_events"].groupBy(LOG_KEY).agg(F.count("*").alias("events"))
    )
    return data.mappings.join(event_counts, MAPPING_KEY, "left").select(
        *LOG_KEY, "esports_game_id", "tournament_id", "events"
    )


def named_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed event with its name and sequence number."""
    return parse_events(Dataset(spark, data_dir)["game_events"]).select(
        *_EVENT_KEY, "event_name", "seq_num"
    )


def signal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``named_events`` with noise events filtered out."""
    return named_events(spark, data_dir).filter(is_signal())


def configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nested fields of every configuration event, including events the load does not use."""
    events = parse_events_named(Dataset(spark, data_dir)["game_events"], CONFIGURATION)
    return events.select(
        *_EVENT_KEY,
        "config_round",
        "attacker_slot",
        F.size("seats").alias("players"),
        "map_name"
    )


def round_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configuration event that defines each round's roster."""
    first_configs = rosters.get_first_configurations(
        Dataset(spark, data_dir)["game_events"]
    )
    return first_configs.select(
        *ROUND_KEY, "config_pos", "attacker_slot", F.size("seats").alias("players")
    )


def team_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the side that each team slot plays in each round."""
    first_configs = rosters.get_first_configurations(
        Dataset(spark, data_dir)["game_events"]
    )
    teams = first_configs.withColumn(
        "team_slot", F.explode(F.array_distinct("seats.team_slot"))
    )
    return teams.select(
        *ROUND_KEY,
        "team_slot",
        team_mode(F.col("team_slot"), F.col("attacker_slot")).alias("team_mode")
    )


def _read_slot_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_events_named(Dataset(spark, data_dir)["game_events"], HIT)


def slot_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hit as logged, before slots are resolved to global ids."""
    return _read_slot_hits(spark, data_dir).select(
        *_EVENT_KEY, "round_num", "causer_slot", "victim_slot", "damage", "is_kill"
    )


def damage_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits by exact and rounded damage value."""
    return (
        _read_slot_hits(spark, data_dir)
        .groupBy("exact_damage", "damage")
        .agg(F.count("*").alias("hits"))
    )


def kill_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per log by raw kill flag and the derived ``is_kill`` value."""
    return (
        _read_slot_hits(spark, data_dir)
        .groupBy(*LOG_KEY, "kill_event", "is_kill")
        .agg(F.count("*").alias("hits"))
    )


def resolved_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct roster slots of each log with their global ids, which are null if unmapped."""
    return (
        round_roster(spark, data_dir)
        .select(*LOG_KEY, "team_slot", "team_id", "player_slot", "player_id")
        .distinct()
    )


def damage_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each hit into two rows: damage dealt by the causer and damage taken by the victim."""
    return hits.build_damage_ledger(damage_hits(spark, data_dir))


def ledger_with_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the damage ledger to the round roster to add team and side, dropping unmatched rows."""
    return hits.join_ledger_to_roster(
        damage_ledger(spark, data_dir), round_roster(spark, data_dir)
    )


def log_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per team, side and player for every mapped log, before the quality gate."""
    return quality.explode_summaries(Dataset(spark, data_dir).logs()).drop("map_name")


def log_scoreboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ``log_summaries`` rows within each log by ascending damage dealt."""
    return build_scoreboards(log_summaries(spark, data_dir), LOG_KEY)


def accepted_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a load of all leagues and years would append, without writing them."""
    return quality.accepted_stats(Dataset(spark, data_dir).logs())
