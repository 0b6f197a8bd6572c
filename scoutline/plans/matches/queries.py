"""Queries that transform mapping records and feed events into game stats."""

from pyspark.sql import DataFrame, SparkSession

from scoutline.functions.ids import format_slot_map
from scoutline.jobs.economy_load import load_economy
from scoutline.jobs.match_load import load_feed
from scoutline.operators import feed_checks, hits, mappings, quality, rosters, rounds
from scoutline.plans.dataset import Dataset
from scoutline.schemas import LOG_KEY
from scoutline.sources.catalog import rejected_mappings_table
from scoutline.sources.scratch import materialize


def match_etl_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole feed into a new stats table and return it: 20 rows for each accepted log."""
    data = Dataset(spark, data_dir)
    return load_feed(
        data["game_events"],
        data["game_mappings"],
        data.output("game_stats"),
        data.output("reports"),
    )


def economy_ability_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load spending and ability use per accepted log, player and side into a new table, and return it."""
    data = Dataset(spark, data_dir)
    return load_economy(
        data["game_events"],
        data["game_mappings"],
        data.output("economy"),
        data.output("reports"),
    )


def valid_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid mapping for each game, with its slot maps formatted as strings."""
    slot_maps = {name: format_slot_map(name) for name in ["team_slots", "player_slots"]}
    return Dataset(spark, data_dir).mappings.withColumns(slot_maps)


def mapping_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the mapping records that loads skip, and return them with the rejection reason."""
    data = Dataset(spark, data_dir)
    quarantine = rejected_mappings_table(spark, data.output("reports"))
    quarantine.overwrite(mappings.rejected_mappings(data["game_mappings"]))
    return quarantine.read().select(
        "league_alias", "file_pos", "platform_game_id", "reason"
    )


def round_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team and side for every round of every mapped log."""
    data = Dataset(spark, data_dir)
    return rosters.build_round_roster(data["game_events"], data.mappings)


def damage_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hits from all mapped logs, with global ids, rounded damage and a kill flag."""
    data = Dataset(spark, data_dir)
    return hits.extract_damage_hits(data["game_events"], data.mappings)


def round_player_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute damage and kills per round and player, with the player's team and side in that round."""
    return rounds.compute_round_player_damage(Dataset(spark, data_dir).rounds())


def game_quality_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report whether each mapped game passes the quality gate, and if not, why. ``strict`` raises on invalid logs."""
    data = Dataset(spark, data_dir)
    statuses = quality.get_game_statuses(data.logs(), data.mappings)
    if strict:
        statuses = materialize(statuses, "statuses")
        quality.fail_on_invalid_logs(statuses)
    return statuses


def game_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of each mapped log at every stage of the load."""
    return (
        Dataset(spark, data_dir)
        .logs()
        .select(*LOG_KEY, "raw_events", "kept_events", "joined_rows", "summary_rows")
    )


def log_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logs that loads will skip and mapped games whose log is missing."""
    data = Dataset(spark, data_dir)
    return mappings.compute_mapping_coverage(
        data["game_events"], data["game_files"], data["game_mappings"]
    )


def log_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every feed log for missing, duplicate, out-of-order and misfiled events."""
    return feed_checks.audit_sequences(Dataset(spark, data_dir)["game_events"])


def event_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in event payloads, with the years in which each occurs."""
    return feed_checks.profile_payload_fields(Dataset(spark, data_dir)["game_events"])
