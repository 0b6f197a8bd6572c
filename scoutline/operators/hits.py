"""Hit extraction and the damage ledger, which records each hit for both the causer and the victim."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.functions.ids import resolve_slot
from scoutline.operators.events import parse_events_named
from scoutline.operators.skew import hint_shuffle_join, skew_join
from scoutline.schemas import (
    HIT,
    LOG_KEY,
    MAPPING_KEY,
    MEASURES,
    PLAYER_SIDE_KEY,
    ROUND_KEY,
)


def extract_damage_hits(feed: DataFrame, mappings: DataFrame) -> DataFrame:
    """Extract all hits from mapped logs, with global player ids and damage rounded to an integer."""
    hits = parse_events_named(feed, HIT).select(
        *ROUND_KEY,
        "event_pos",
        "causer_slot",
        "victim_slot",
        "damage",
        "is_kill",
        "wall_time",
    )
    return skew_join(hits, hint_shuffle_join(mappings), MAPPING_KEY).select(
        *LOG_KEY,
        "event_pos",
        "round_num",
        resolve_slot("player_slots", "causer_slot").alias("causer_id"),
        resolve_slot("player_slots", "victim_slot").alias("victim_id"),
        "damage",
        "is_kill",
        "wall_time",
    )


def ledger_entries(causer_col: str, victim_col: str, output_col: str) -> Column:
    """Build a hit's two ledger entries: damage dealt and any kill for the causer, damage taken for the victim."""
    damage = F.coalesce("damage", F.lit(0))
    zero = F.lit(0).cast("bigint")

    def build_entry(player_col: str, *amounts: Column) -> Column:
        measures = (amount.alias(measure) for amount, measure in zip(amounts, MEASURES))
        return F.struct(F.col(player_col).alias(output_col), *measures)

    return F.array(
        build_entry(causer_col, damage, zero, F.col("is_kill").cast("bigint")),
        build_entry(victim_col, zero, damage, zero),
    )


def build_damage_ledger(hits: DataFrame) -> DataFrame:
    """Explode each hit into a causer row and a victim row. Self-damage and team kills get no special handling."""
    return hits.select(
        *ROUND_KEY,
        "event_pos",
        F.inline(ledger_entries("causer_id", "victim_id", "player_id")),
    )


def join_ledger_to_roster(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Join the ledger to the roster on round and player to add team and side, with one row per matching roster entry."""
    joined = skew_join(
        ledger,
        hint_shuffle_join(roster.select(*ROUND_KEY, *PLAYER_SIDE_KEY)),
        [*ROUND_KEY, "player_id"],
    )
    return joined.select(*ROUND_KEY, "event_pos", *PLAYER_SIDE_KEY, *MEASURES)
