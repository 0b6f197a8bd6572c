"""Incrementally update season totals per player as stats are appended."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoutline.functions.aggregates import aggregate_columns, sum_columns
from scoutline.operators.skew import filter_by_keys
from scoutline.schemas import (
    GAME_KEY,
    MEASURE_FIELDS,
    MEASURES,
    SEASON_KEY,
    STATS_COLUMNS,
)
from scoutline.sources.catalog import stats_table
from scoutline.sources.scratch import temporarily_stored
from scoutline.streaming.base import UpsertTable, StreamJob

_PLAYER_KEY = [*SEASON_KEY, "player_id"]


class PlayerTotals(StreamJob):
    """Upserts totals for the players in each batch, ignoring duplicate rows however late they arrive.

    The stream is stateless. Each batch is deduplicated against a table of processed rows, filtered to its own games.
    """

    @property
    def totals(self) -> UpsertTable:
        schema = f"league_alias string, year int, player_id bigint, games bigint, {MEASURE_FIELDS}, last_game_id bigint"
        return UpsertTable(
            self.spark, f"{self.folder}/totals", schema, _PLAYER_KEY, SEASON_KEY
        )

    def run(self, stats: DataFrame) -> StreamingQuery:
        return self._start(stats.select(STATS_COLUMNS), self._store)

    def read(self) -> DataFrame:
        return self.totals.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert totals before marking rows as seen, so a replay never drops uncounted rows as duplicates."""
        seen_table = stats_table(self.spark, f"{self.folder}/seen")
        seen_df = filter_by_keys(
            seen_table.read_or_empty(), batch_df, *GAME_KEY
        ).withColumn("is_new", F.lit(False))
        combined_df = seen_df.union(batch_df.withColumn("is_new", F.lit(True)))
        deduplicated_df = combined_df.groupBy(STATS_COLUMNS).agg(
            *aggregate_columns("every", "is_new")
        )
        with temporarily_stored(deduplicated_df, "rows") as stats:
            measure_sums = [
                F.sum(F.when(F.col("is_new"), F.col(name))).alias(name)
                for name in MEASURES
            ]
            player_games = stats.groupBy(
                *_PLAYER_KEY, F.col("esports_game_id").alias("last_game_id")
            ).agg(
                F.every("is_new").cast("bigint").alias("games"),
                *measure_sums,
                F.bool_or("is_new").alias("changed"),
            )
            increments = player_games.filter("changed").drop("changed")
            subtotals = self.totals.read_matching(
                stats.filter("is_new"), _PLAYER_KEY
            ).unionByName(increments)
            totals = subtotals.groupBy(_PLAYER_KEY).agg(
                *sum_columns("games", *MEASURES),
                *aggregate_columns("max", "last_game_id"),
            )
            self.totals.upsert(totals, batch_id)
            seen_table.append_once(stats.filter("is_new"), "batch", batch_id)
