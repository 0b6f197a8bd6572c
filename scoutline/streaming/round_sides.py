"""Streaming totals per side, allowing for rosters that arrive after a round's hits or are superseded.

A streaming aggregation cannot retract hits attributed to the wrong roster, so the stream aggregates
only roster-independent facts: each round's totals per slot and its first lineup. Whenever one of
these changes, the round's side assignments are recomputed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoutline.functions.aggregates import try_sum_columns
from scoutline.functions.evaluation import evaluate_once
from scoutline.operators.events import has_event_name, parse_events_named
from scoutline.operators.hits import ledger_entries
from scoutline.operators.rosters import resolved_roster, is_roster_event
from scoutline.operators.skew import skew_join
from scoutline.schemas import (
    CONFIGURATION,
    HIT,
    LOG_KEY,
    LOG_FIELDS,
    MAPPING_KEY,
    MEASURE_FIELDS,
    MEASURES,
    PLAYER_SIDE_KEY,
    ROUND_KEY,
    SEASON_KEY,
)
from scoutline.sources.scratch import materialize
from scoutline.streaming.base import UpsertTable, StreamJob

_LINEUP_TYPE = "struct<event_pos: bigint, attacker_slot: int, seats: array<struct<team_slot: int, player_slot: int>>>"

_SIDES_EXPR = """
    flatten(transform(roster, seat -> transform(
        filter(slots, total -> player_slots[total.slot] = seat.player_id),
        total -> struct(
            seat.team_id, seat.team_mode, seat.player_id,
            total.damage_dealt, total.damage_taken, total.players_killed))))
"""


def build_round_facts(feed: DataFrame) -> DataFrame:
    """Aggregate totals per round and ``slot``. The row with a null slot holds the round's first ``lineup``."""
    lineup = F.when(is_roster_event(), F.struct("event_pos", "attacker_slot", "seats"))
    events = (
        parse_events_named(feed, CONFIGURATION, HIT)
        .withColumn("lineup", evaluate_once(lineup))
        .select(
            *LOG_KEY,
            F.when(has_event_name(HIT), F.col("round_num"))
            .otherwise(F.col("config_round"))
            .alias("round_num"),
            "lineup",
            F.when(
                has_event_name(HIT),
                ledger_entries("causer_slot", "victim_slot", "slot"),
            ).alias("entries"),
        )
    )
    entries = events.select("*", F.inline_outer("entries"))
    valid_entries = entries.filter(
        "round_num IS NOT NULL AND (lineup IS NOT NULL OR slot IS NOT NULL)"
    )
    return valid_entries.groupBy(*ROUND_KEY, "slot").agg(
        F.min("lineup").alias("lineup"), *try_sum_columns(*MEASURES)
    )


def _assign_sides(facts: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return one row per round with all its ``sides``, so that an upsert also removes stale entries."""
    slots = F.collect_list(F.struct("slot", *MEASURES)).alias("slots")
    rounds = (
        facts.groupBy(ROUND_KEY)
        .agg(F.min("lineup").alias("lineup"), slots)
        .dropna(subset="lineup")
    )
    mapped_rounds = skew_join(rounds.select("*", "lineup.*"), mappings, MAPPING_KEY)
    return mapped_rounds.withColumn("roster", resolved_roster()).selectExpr(
        *ROUND_KEY, f"{_SIDES_EXPR} AS sides"
    )


class RoundSides(StreamJob):
    """Maintains damage and kill totals per log, team, side and player. No data quality checks are applied."""

    @property
    def rounds(self) -> UpsertTable:
        side_fields = (
            f"team_id bigint, team_mode string, player_id bigint, {MEASURE_FIELDS}"
        )
        schema = f"{LOG_FIELDS}, round_num int, sides array<struct<{side_fields}>>"
        return UpsertTable(
            self.spark, f"{self.folder}/totals", schema, ROUND_KEY, SEASON_KEY
        )

    @property
    def _facts(self) -> UpsertTable:
        schema = f"{LOG_FIELDS}, round_num int, slot int, lineup {_LINEUP_TYPE}, {MEASURE_FIELDS}"
        return UpsertTable(
            self.spark, f"{self.folder}/facts", schema, [*ROUND_KEY, "slot"], SEASON_KEY
        )

    def run(self, feed: DataFrame, mappings: DataFrame) -> StreamingQuery:
        mappings = materialize(mappings, "mappings")

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            self._facts.upsert(updates_df, batch_id)
            self.rounds.upsert(
                _assign_sides(
                    self._facts.read_matching(updates_df, ROUND_KEY), mappings
                ),
                batch_id,
            )

        return self._start(build_round_facts(feed), upsert_batch)

    def read(self) -> DataFrame:
        """Return the totals as of the last batch. Totals that overflow 64 bits are null."""
        sides = self.rounds.read().select(*LOG_KEY, F.inline("sides"))
        return sides.groupBy(*LOG_KEY, *PLAYER_SIDE_KEY).agg(
            *try_sum_columns(*MEASURES)
        )
