"""Load master data from the raw zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoutline.operators import master_data
from scoutline.sources.catalog import region_table
from scoutline.sources.raw_zone import RawZone
from scoutline.sources.scratch import scratch_scope
from scoutline.sources.table import Table


def invalid_ids_table(spark: SparkSession, reports_dir: str) -> Table:
    """Return the report table of non-integer ids, which never match in joins."""
    schema = (
        "league_alias string, entity string, field string, text string, records bigint"
    )
    return Table(spark, f"{reports_dir}/invalid_ids", schema)


def load_player_regions(
    spark: SparkSession,
    raw_root: str,
    target_path: str,
    reports_dir: str,
    leagues: Sequence[str] | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Create and return the region table at ``target_path``. If it already exists, raise without modifying it."""
    table = region_table(spark, target_path, table_format)
    with scratch_scope(spark):
        entity_dfs = RawZone(spark, raw_root, leagues).master_data(
            "leagues", "teams", "players"
        )
        table.create(master_data.player_regions(**entity_dfs))
        invalid_ids_table(spark, reports_dir).overwrite(
            master_data.count_invalid_ids(entity_dfs)
        )
    return table.read()


def read_master_table(
    spark: SparkSession,
    raw_root: str,
    reports_dir: str,
    leagues: Sequence[str] | None = None,
) -> DataFrame:
    """Return the denormalized table of leagues, tournaments, teams and players, and write the invalid id report."""
    raw_zone = RawZone(spark, raw_root, leagues)
    entity_dfs = raw_zone.master_data(*master_data.ID_FIELDS)
    invalid_ids_table(spark, reports_dir).overwrite(
        master_data.count_invalid_ids(entity_dfs)
    )
    return master_data.build_master_table(**entity_dfs)
