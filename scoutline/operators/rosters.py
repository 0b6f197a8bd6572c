"""Round rosters: each player's team and side in each round."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.functions.game import team_mode
from scoutline.functions.ids import resolve_slot
from scoutline.operators.events import parse_events_named
from scoutline.operators.ordering import first_per_group
from scoutline.operators.skew import hint_shuffle_join, skew_join
from scoutline.schemas import CONFIGURATION, LOG_KEY, MAPPING_KEY, ROUND_KEY


def is_roster_event() -> Column:
    """Return whether an event can define a roster: a configuration with a round and at least one player."""
    return F.isnotnull("config_round") & (F.size("seats") > 0)


@cache
def resolved_roster() -> Column:
    """Add sides and global ids to a configuration's ``seats``. The row must already be joined to its mapping."""
    return F.transform(
        "seats",
        lambda entry: F.struct(
            entry.team_slot.alias("team_slot"),
            resolve_slot("team_slots", entry.team_slot).alias("team_id"),
            team_mode(entry.team_slot, F.col("attacker_slot")).alias("team_mode"),
            entry.player_slot.alias("player_slot"),
            resolve_slot("player_slots", entry.player_slot).alias("player_id"),
        ),
    )


def get_first_configurations(feed: DataFrame) -> DataFrame:
    """Return each round's first configuration, in log order, that lists at least one player."""
    configurations = parse_events_named(feed, CONFIGURATION).filter(is_roster_event())
    candidates = configurations.select(
        *LOG_KEY,
        F.col("config_round").alias("round_num"),
        F.col("event_pos").alias("config_pos"),
        "attacker_slot",
        "seats"
    )
    return first_per_group(candidates, ROUND_KEY, ["config_pos"])


def build_round_roster(feed: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return one row per round and roster entry for every mapped log."""
    mapped_configs = skew_join(
        get_first_configurations(feed), hint_shuffle_join(mappings), MAPPING_KEY
    )
    return mapped_configs.select(*ROUND_KEY, "config_pos", F.inline(resolved_roster()))
