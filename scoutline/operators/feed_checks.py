"""Data quality checks for the live feed: sequence gaps, duplicates and payload schema profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.functions.aggregates import sum_columns
from scoutline.functions.json_values import json_type, parse_object_entries
from scoutline.operators.events import parse_events, unwrap_events
from scoutline.operators.ordering import Ordered
from scoutline.schemas import LOG_KEY
from scoutline.sources.scratch import materialize


def audit_sequences(feed: DataFrame) -> DataFrame:
    """Count events per log that are unnumbered, duplicated, missing, out of order or have a mismatched game id."""
    game_id_mismatch = (F.col("stated_game_id") != F.col("platform_game_id")).alias(
        "is_foreign"
    )
    event_metadata = parse_events(feed, ["platformGameId"]).select(
        *LOG_KEY, "event_pos", "seq_num", game_id_mismatch
    )
    events = Ordered.by_position(
        materialize(event_metadata, "stamps"), LOG_KEY, "event_pos"
    ).in_small_tasks()
    with_running_max = events.with_earlier_max("highest_before", F.col("seq_num"))
    # Count distinct sequence numbers with one bitmap per bucket of 64 consecutive values.
    buckets = with_running_max.rows.groupBy(*LOG_KEY, F.shiftright("seq_num", 6)).agg(
        F.count("*").alias("events"),
        F.count("seq_num").alias("numbered"),
        F.expr("nvl(bit_count(bit_or(shiftleft(1L, int(seq_num & 63)))), 0) AS seen"),
        F.min("seq_num").alias("lowest"),
        F.max("seq_num").alias("highest"),
        F.expr("count_if(seq_num < highest_before) AS out_of_order"),
        F.count_if("is_foreign").alias("foreign_ids"),
    )
    # Use a decimal because the difference between two 64-bit values can overflow a bigint.
    missing_count = "try_cast(nvl(CAST(max(highest) AS decimal(20)) - min(lowest) + 1 - sum(seen), 0) AS bigint) AS lost"
    return buckets.groupBy(LOG_KEY).agg(
        *sum_columns("events"),
        F.expr("sum(events - numbered) AS unnumbered"),
        F.expr("sum(numbered - seen) AS resent"),
        F.expr(missing_count),
        *sum_columns("out_of_order", "foreign_ids"),
    )


def profile_payload_fields(feed: DataFrame) -> DataFrame:
    """Return occurrence counts and the year range for each event name, payload field and JSON type."""
    field_key = ["event_name", "field_name", "json_type"]
    payloads = unwrap_events(feed).select(
        *LOG_KEY, "event_name", parse_object_entries("payload").alias("fields")
    )
    # A log has few distinct payload schemas, so aggregate by schema before exploding the fields.
    schema_columns = [
        F.map_keys("fields").alias("names"),
        F.transform(F.map_values("fields"), json_type).alias("types"),
    ]
    schema_counts = payloads.groupBy(*LOG_KEY, "event_name", *schema_columns).agg(
        F.count("*").alias("events")
    )
    fields = schema_counts.withColumn(
        "field_name", F.explode(F.array_distinct("names"))
    )
    first_type = F.expr("element_at(types, int(array_position(names, field_name)))")
    per_log = (
        fields.withColumn("json_type", first_type)
        .groupBy(*field_key, *LOG_KEY)
        .agg(*sum_columns("events"))
    )
    return per_log.groupBy(field_key).agg(
        *sum_columns("events"),
        F.count("*").alias("logs"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
