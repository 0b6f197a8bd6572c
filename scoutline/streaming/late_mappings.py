"""Match a stream of log files to a stream of mapping records that may arrive late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoutline.functions.times import millis_between
from scoutline.operators.mappings import parse_mappings
from scoutline.schemas import LOG_KEY, LOG_FIELDS, MAPPING_KEY, SEASON_KEY
from scoutline.streaming.base import UpsertTable, StreamJob


class LateMappings(StreamJob):
    """Tracks each file as ``waiting``, ``ready`` or, if its mapping arrived after it, ``late_mapping``.

    A stream-stream join could neither emit a file that is still waiting nor update a match when an
    earlier record arrives out of order. The streams are therefore unioned and aggregated per game. The state holds
    the first valid record and one arrival time for each year folder.
    """

    @property
    def files(self) -> UpsertTable:
        schema = f"{LOG_FIELDS}, status string, esports_game_id bigint, wait_ms bigint"
        return UpsertTable(
            self.spark, f"{self.folder}/files", schema, LOG_KEY, SEASON_KEY
        )

    def run(self, files: DataFrame, mapping_records: DataFrame) -> StreamingQuery:
        file_arrivals = files.select(
            *MAPPING_KEY, F.struct("year", "received_at").alias("file")
        )
        mappings = parse_mappings(mapping_records).select(
            *MAPPING_KEY,
            F.struct("file_pos", "esports_game_id", "received_at").alias("mapping"),
        )
        games = (
            file_arrivals.unionByName(mappings, allowMissingColumns=True)
            .groupBy(MAPPING_KEY)
            .agg(
                F.collect_set("file").alias("files"), F.min("mapping").alias("mapping")
            )
        )
        is_waiting = F.isnull("mapping")
        is_late = F.col("mapping.received_at") > F.col("received_at")
        statuses = games.select("*", F.inline("files")).select(
            *LOG_KEY,
            F.when(is_waiting, "waiting")
            .when(is_late, "late_mapping")
            .otherwise("ready")
            .alias("status"),
            "mapping.esports_game_id",
            F.when(is_late, millis_between("received_at", "mapping.received_at"))
            .when(~is_waiting, 0)
            .alias("wait_ms"),
        )
        return self._start(statuses, self.files.upsert)

    def read(self) -> DataFrame:
        return self.files.read()
