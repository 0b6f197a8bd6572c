"""Spark sessions for the tests."""

from pyspark.sql import SparkSession

from scoutline.session import session_builder

# At cluster scale, no table is small enough to broadcast or fit in one partition. These settings force small
# test data through the same execution paths, in a time zone that exposes any dependence on local time.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def local_session(checkpoint_dir: str) -> SparkSession:
    """Get or create a local session that retries failed tasks, as a cluster would."""
    spark = (
        session_builder()
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def session_with_config(spark: SparkSession, config: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, value)
    return session
