"""Ingest and monitor the live event feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoutline.functions.aggregates import sum_columns
from scoutline.functions.evaluation import evaluate_once
from scoutline.functions.times import millis_between
from scoutline.operators.events import (
    has_event_name,
    is_noise,
    parse_events,
    unwrap_events,
)
from scoutline.schemas import HIT, LOG_KEY, LOG_FIELDS, SEASON_KEY
from scoutline.session import run_together, unsorted_writes
from scoutline.sources.table import Table
from scoutline.streaming.base import UpsertTable, StreamJob

LATE_AFTER_MS = 600_000

_ARRIVAL_FIELDS = f"{LOG_FIELDS}, event_pos bigint, received_at timestamp"
_EVENT_CLASS_KEY = [*SEASON_KEY, "event_name", "outcome"]


class EventClassifier(StreamJob):
    """Stateless job that extracts event names, drops noise, quarantines unnamed events and stores the rest."""

    @property
    def events(self) -> Table:
        schema = f"{_ARRIVAL_FIELDS}, event_name string, seq_num bigint, metadata string, payload string"
        return Table(
            self.spark, f"{self.folder}/events", schema, SEASON_KEY, rebalance=False
        )

    @property
    def quarantine(self) -> Table:
        return Table(
            self.spark, f"{self.folder}/quarantine", f"{_ARRIVAL_FIELDS}, body string"
        )

    @property
    def _batch_counts(self) -> Table:
        schema = "league_alias string, year int, event_name string, outcome string, events bigint"
        return Table(self.spark, f"{self.folder}/counts", schema)

    def run(self, feed: DataFrame) -> StreamingQuery:
        outcome = (
            F.when(F.isnull("event_name"), "quarantined")
            .when(is_noise(), "dropped")
            .otherwise("kept")
        )
        classified_events = (
            unwrap_events(feed)
            .withColumn("outcome", outcome)
            .selectExpr(
                *LOG_KEY,
                "event_pos",
                "received_at",
                "event_name",
                "outcome",
                "seq_num",
                "IF(outcome = 'kept', metadata, NULL) AS metadata",
                "IF(outcome = 'kept', payload, NULL) AS payload",
                "IF(outcome = 'quarantined', body, NULL) AS body",
            )
        )
        return self._start(classified_events, self._store)

    def read(self) -> DataFrame:
        """Return cumulative event counts by season, event name and outcome."""
        return (
            self._batch_counts.read_or_empty()
            .groupBy(_EVENT_CLASS_KEY)
            .agg(*sum_columns("events"))
        )

    def _store(self, events: DataFrame, batch_id: int) -> None:
        counts = events.groupBy(_EVENT_CLASS_KEY).agg(F.count("*").alias("events"))
        with unsorted_writes(self.spark):
            run_together(
                self.spark,
                lambda: self.events.append_once(
                    events.filter("outcome = 'kept'"), "batch", batch_id
                ),
                lambda: self.quarantine.append_once(
                    events.filter("outcome = 'quarantined'"), "batch", batch_id
                ),
                lambda: self._batch_counts.append_once(counts, "batch", batch_id),
            )


class FeedMonitor(StreamJob):
    """Tracks event volume, hits and late arrivals per league in hourly UTC event-time windows.

    No watermark is set, so an event that arrives days late is still counted in its window. State holds
    only one row per league and hour.
    """

    @property
    def hours(self) -> UpsertTable:
        schema = (
            "league_alias string, window_start timestamp, "
            "events bigint, hits bigint, late_events bigint, max_delay_ms bigint"
        )
        keys = ["league_alias", "window_start"]
        return UpsertTable(
            self.spark,
            f"{self.folder}/hours",
            schema,
            keys,
            partition_by=["league_alias"],
        )

    def run(self, feed: DataFrame) -> StreamingQuery:
        events = parse_events(feed).select(
            "league_alias",
            "event_name",
            "received_at",
            evaluate_once(F.col("wall_time")).alias("wall_time"),
        )
        delay_ms = millis_between("wall_time", "received_at")
        hourly_metrics = events.groupBy(
            "league_alias", F.window("wall_time", "1 hour")
        ).agg(
            F.count("*").alias("events"),
            F.count_if(has_event_name(HIT)).alias("hits"),
            F.count_if(delay_ms > LATE_AFTER_MS).alias("late_events"),
            F.max(delay_ms).alias("max_delay_ms"),
        )
        return self._start(
            hourly_metrics.withColumn("window_start", F.col("window.start")),
            self.hours.upsert,
        )

    def read(self) -> DataFrame:
        return self.hours.read()
