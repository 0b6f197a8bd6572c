"""Incrementally maintain the history of players' team memberships (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.operators.careers import (
    build_player_periods,
    extract_player_states,
    find_invalid_player_records,
)
from scoutline.operators.skew import skew_join
from scoutline.schemas import INPUT_SCHEMAS
from scoutline.session import run_together
from scoutline.sources.scratch import materialize, scratch_scope
from scoutline.sources.table import Table

_STATE_SCHEMA = "team_id bigint, player_is_active boolean"


class PlayerHistory:
    """Three tables under one folder: validity ``periods``, their source ``states`` and a ``quarantine``.

    States are retained because a late-arriving record can split a period, and the later states are needed to find
    where that period resumes. Periods are hash-partitioned into ``buckets`` by player, so a merge reads
    only the affected buckets. The number of buckets must not change for the lifetime of the tables.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 8):
        self._bucket = F.pmod(F.hash("player_id"), F.lit(buckets))
        period_schema = f"player_id bigint, valid_from timestamp, valid_to timestamp, {_STATE_SCHEMA}, is_current boolean"
        self.periods = Table(
            spark,
            f"{folder}/periods",
            f"{period_schema}, bucket int",
            ["bucket"],
            ["player_id"],
        )
        self.states = Table(
            spark,
            f"{folder}/states",
            f"player_id bigint, updated_at timestamp, {_STATE_SCHEMA}",
            sort_by=["player_id"],
        )
        self.quarantine = Table(
            spark, f"{folder}/quarantine", f"{INPUT_SCHEMAS['players']}, reason string"
        )

    def merge(self, records: DataFrame) -> None:
        """Merge player records into the history. Ordering, batching and duplicates do not affect the result."""
        states = extract_player_states(records)
        run_together(
            records.sparkSession,
            lambda: self.states.insert_missing(states),
            lambda: self.quarantine.insert_missing(
                find_invalid_player_records(records)
            ),
        )
        affected_states = skew_join(
            self.states.read(),
            states.select("player_id").distinct(),
            ["player_id"],
            "left_semi",
        )
        with scratch_scope(records.sparkSession):
            periods = build_player_periods(affected_states).withColumn(
                "bucket", self._bucket
            )
            self.periods.upsert(materialize(periods, "periods"), ["player_id"])

    def read(self) -> DataFrame:
        return self.periods.read_or_empty().drop("bucket")
