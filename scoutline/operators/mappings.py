"""Parse and validate mapping records, which link a log to its global game, tournament, team and player ids."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.functions.evaluation import evaluate_once
from scoutline.functions.ids import parse_id, parse_slot
from scoutline.operators.ordering import first_per_group
from scoutline.operators.skew import hint_shuffle_join
from scoutline.schemas import LOG_KEY, MAPPING_KEY

_RECORD_KEY = ["league_alias", "file_pos"]

# A record's rejection reason, or null if it is valid. Requires the parsed ``numbers`` column.
_REJECTION_REASON_SQL = """
    CASE WHEN platform_game_id IS NULL OR esports_game_id IS NULL OR tournament_id IS NULL
              OR team_mapping IS NULL OR participant_mapping IS NULL THEN 'missing_field'
         WHEN numbers.game IS NULL OR numbers.tournament IS NULL THEN 'bad_id'
         WHEN exists(numbers.team_slots || numbers.player_slots, slot -> slot IS NULL) THEN 'bad_slot'
         WHEN exists(numbers.team_ids || numbers.player_ids, id -> id IS NULL) THEN 'bad_slot_id'
         WHEN array_distinct(numbers.team_slots) <> numbers.team_slots
              OR array_distinct(numbers.player_slots) <> numbers.player_slots THEN 'slot_collision' END
"""


@cache
def _parse_numeric_fields() -> Column:
    return F.struct(
        parse_id("esports_game_id").alias("game"),
        parse_id("tournament_id").alias("tournament"),
        F.transform(F.map_keys("team_mapping"), parse_slot).alias("team_slots"),
        F.transform(F.map_values("team_mapping"), parse_id).alias("team_ids"),
        F.transform(F.map_keys("participant_mapping"), parse_slot).alias(
            "player_slots"
        ),
        F.transform(F.map_values("participant_mapping"), parse_id).alias("player_ids"),
    )


def _validate_records(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "numbers", evaluate_once(_parse_numeric_fields())
    ).withColumn("fault", F.expr(_REJECTION_REASON_SQL))


def parse_mappings(records: DataFrame) -> DataFrame:
    """Return all valid records with integer ids and the ``team_slots`` and ``player_slots`` maps."""
    replaced_columns = [
        "esports_game_id",
        "tournament_id",
        "team_mapping",
        "participant_mapping",
    ]
    return (
        _validate_records(records)
        .filter("fault IS NULL")
        .selectExpr(
            *(column for column in records.columns if column not in replaced_columns),
            "numbers.game AS esports_game_id",
            "numbers.tournament AS tournament_id",
            "map_from_arrays(numbers.team_slots, numbers.team_ids) AS team_slots",
            "map_from_arrays(numbers.player_slots, numbers.player_ids) AS player_slots",
        )
    )


def get_first_valid_mappings(records: DataFrame) -> DataFrame:
    """Return the first valid mapping in file order for each league and platform game id."""
    columns = [
        *MAPPING_KEY,
        "file_pos",
        "esports_game_id",
        "tournament_id",
        "team_slots",
        "player_slots",
    ]
    return first_per_group(
        parse_mappings(records).select(columns), MAPPING_KEY, ["file_pos"]
    )


def rejected_mappings(records: DataFrame) -> DataFrame:
    """Return the raw records that ``get_first_valid_mappings`` drops, with a rejection ``reason``."""
    rejected = records.join(
        hint_shuffle_join(get_first_valid_mappings(records).select(_RECORD_KEY)),
        _RECORD_KEY,
        "left_anti",
    )
    return _validate_records(rejected).select(
        *records.columns, F.coalesce("fault", F.lit("repeated")).alias("reason")
    )


def compute_mapping_coverage(
    feed: DataFrame, files: DataFrame, records: DataFrame
) -> DataFrame:
    """Reconcile the logs from the feed and the files against the mapping records.

    A log is ``matched``, has only an ``invalid_mapping``, is mapped only in an ``other_league`` or is
    ``unmapped``. A valid mapping with no matching log is reported as ``no_log``, with a null year.
    """
    log_sources = feed.select(*LOG_KEY, F.lit(True).alias("fed")).union(
        files.select(*LOG_KEY, F.lit(False))
    )
    logs = log_sources.groupBy(LOG_KEY).agg(
        F.bool_or("fed").alias("in_events"), F.bool_or(~F.col("fed")).alias("in_files")
    )
    first_valid = F.expr(
        "min_by(numbers.game, file_pos) FILTER (WHERE fault IS NULL) AS esports_game_id"
    )
    league_mappings = (
        _validate_records(records)
        .groupBy(MAPPING_KEY)
        .agg(first_valid, F.lit(True).alias("named_here"))
    )
    known_game_ids = records.select(
        "platform_game_id", F.lit(True).alias("named_anywhere")
    ).distinct()

    has_log = F.col("in_events").isNotNull()
    has_mapping = F.col("esports_game_id").isNotNull()
    state = (
        F.when(~has_log, "no_log")
        .when(has_mapping, "matched")
        .when(F.col("named_here"), "invalid_mapping")
        .when(F.col("named_anywhere"), "other_league")
        .otherwise("unmapped")
    )
    return (
        logs.join(known_game_ids, "platform_game_id", "left")
        .join(league_mappings, MAPPING_KEY, "full")
        .filter(has_log | has_mapping)
        .select(
            *LOG_KEY, "in_events", "in_files", state.alias("state"), "esports_game_id"
        )
        .fillna(False, ["in_events", "in_files"])
    )
