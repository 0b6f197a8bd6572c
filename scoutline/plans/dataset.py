"""Access to a directory of input tables and the derived data that many queries share."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from scoutline.operators.mappings import get_first_valid_mappings
from scoutline.operators.master_data import player_regions
from scoutline.operators.outcomes import player_map_stats
from scoutline.operators.quality import accepted_rounds, summarise_logs
from scoutline.operators.rounds import aggregate_feed_rounds
from scoutline.sources.catalog import map_stats_table, region_table, serving_table
from scoutline.sources.inputs import read_input
from scoutline.sources.scratch import scratch_path
from scoutline.sources.table import Table


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the input tables in ``folder``. Output tables are written to scratch space."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        return read_input(self.spark, self.folder, table)

    def output(self, label: str) -> str:
        return scratch_path(self.spark, label)

    @cached_property
    def mappings(self) -> DataFrame:
        return get_first_valid_mappings(self["game_mappings"])

    def rounds(self, kill_times: bool = False) -> DataFrame:
        return aggregate_feed_rounds(self["game_events"], self.mappings, kill_times)

    def accepted_rounds(self, kill_times: bool = False) -> DataFrame:
        return accepted_rounds(self.rounds(kill_times))

    def logs(self) -> DataFrame:
        return summarise_logs(self.rounds())

    def regions(self) -> DataFrame:
        """Return the rows of the region table, including duplicates."""
        return player_regions(self["leagues"], self["teams"], self["players"])

    def publish_regions(self) -> Table:
        table = region_table(self.spark, self.output("player_regions"))
        table.create(self.regions())
        return table

    def publish_stats(self) -> Table:
        table = serving_table(self.spark, self.output("game_stats"))
        table.create(self["stored_stats"])
        return table

    def publish_map_stats(self, logs: DataFrame) -> Table:
        table = map_stats_table(self.spark, self.output("map_stats"))
        table.create(player_map_stats(logs))
        return table
