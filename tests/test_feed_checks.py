"""Test the sequence number audit on a feed that is too large for one task."""

from scoutline.operators.feed_checks import audit_sequences
from tests.support import games
from tests.support.compare import assert_rows
from tests.support.folders import make_dataframe
from tests.support.plans import get_executed_plan


def test_sequence_audit_scales_sort_partitions_with_feed_size(spark, monkeypatch):
    monkeypatch.setattr("scoutline.operators.ordering.ROWS_PER_TASK", 2)
    seq_nums = [*range(-65, 66), 63, -1, 70, None]
    events = [
        games.event("snapshot", {}, sequenceNumber=seq_num) for seq_num in seq_nums
    ]
    audit_df = audit_sequences(
        make_dataframe(spark, "game_events", games.feed_rows(events))
    )
    assert (
        f", {max(68, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in get_executed_plan(audit_df)
    )
    assert_rows(audit_df, [("north", 2024, "srv:1", 135, 1, 2, 4, 2, 0)])
