"""Running damage and kill totals per game and player."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoutline.functions.aggregates import try_sum_columns
from scoutline.functions.ids import resolve_slot
from scoutline.operators.events import parse_events_named
from scoutline.operators.hits import ledger_entries
from scoutline.schemas import (
    HIT,
    LOG_KEY,
    LOG_FIELDS,
    MAPPING_KEY,
    MEASURE_FIELDS,
    MEASURES,
    SEASON_KEY,
)
from scoutline.sources.scratch import materialize
from scoutline.streaming.base import UpsertTable, StreamJob


class LiveScoreboard(StreamJob):
    """Aggregates every hit as it arrives, without waiting for rosters or data quality checks.

    Totals are aggregated per slot and joined to the mappings only when they change. A high-volume log therefore
    contributes ten rows per batch to the join rather than one per hit.
    """

    @property
    def slots(self) -> UpsertTable:
        schema = f"{LOG_FIELDS}, slot int, player_id bigint, {MEASURE_FIELDS}"
        return UpsertTable(
            self.spark,
            f"{self.folder}/scoreboard",
            schema,
            [*LOG_KEY, "slot"],
            SEASON_KEY,
        )

    def run(self, feed: DataFrame, mappings: DataFrame) -> StreamingQuery:
        mappings = materialize(mappings, "mappings")
        hits = parse_events_named(feed, HIT)
        entries = hits.select(
            *LOG_KEY, F.inline(ledger_entries("causer_slot", "victim_slot", "slot"))
        )
        totals = entries.groupBy(*LOG_KEY, "slot").agg(*try_sum_columns(*MEASURES))

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            mapped_df = updates_df.join(mappings, MAPPING_KEY).withColumn(
                "player_id", resolve_slot("player_slots", "slot")
            )
            self.slots.upsert(mapped_df.dropna(subset="player_id"), batch_id)

        return self._start(totals, upsert_batch)

    def read(self) -> DataFrame:
        """Return the scoreboard as of the last batch. Totals that overflow 64 bits are null."""
        return (
            self.slots.read()
            .groupBy(*LOG_KEY, "player_id")
            .agg(*try_sum_columns(*MEASURES))
        )
