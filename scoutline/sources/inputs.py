"""Input tables: raw records landed as Parquet, one table per record type."""

from pyspark.sql import DataFrame, SparkSession

from scoutline.schemas import INPUT_SCHEMAS


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``schemas.INPUT_SCHEMAS`` from ``data_dir``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))
