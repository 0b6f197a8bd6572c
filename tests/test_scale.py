"""Tests for the query plan properties that determine how jobs scale on large, skewed data."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from scoutline.jobs.match_load import load_feed
from scoutline.operators.mappings import get_first_valid_mappings
from scoutline.operators.outcomes import round_results
from scoutline.operators.quality import accepted_rounds, accepted_stats, summarise_logs
from scoutline.operators.requests import lookup_stats
from scoutline.operators.rounds import aggregate_feed_rounds
from scoutline.operators.skew import flag_possible_matches, skew_join
from scoutline.plans.index import QUERIES
from scoutline.scouting import Scout
from scoutline.sources import scratch
from scoutline.sources.catalog import region_table, serving_table
from scoutline.sources.inputs import read_input
from tests.support import games
from tests.support.compare import assert_rows, data_dir
from tests.support.folders import make_dataframe, write_inputs
from tests.support.plans import assert_scalable, get_executed_plan
from tests.support.sessions import CLUSTER_LIKE_CONFIG, session_with_config
from tests.support.side_by_side import start_cases

AGGRESSIVE_SKEW_JOIN_CONF = CLUSTER_LIKE_CONFIG | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def make_skewed_facts(spark):
    """Return 30,000 rows, a third of which share hot key 0."""
    return spark.range(0, 30_000, 1, 12).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark):
    facts_df = make_skewed_facts(session_with_config(spark, AGGRESSIVE_SKEW_JOIN_CONF))
    joined_df = (
        skew_join(facts_df, facts_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.sum("id"), F.max("count"))
    )
    assert len(joined_df.collect()) == 20_001
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(("words", "most_flagged"), [(1 << 19, 1010), (4, 30_000)])
def test_bitmap_filter_has_no_false_negatives_at_any_size(
    cluster, monkeypatch, words, most_flagged
):
    monkeypatch.setattr("scoutline.operators.skew.BITMAP_WORDS", words)
    flagged_df = flag_possible_matches(
        cluster.range(30_000), cluster.range(0, 30_000, 30), ["id"], "flag"
    ).filter("flag")
    ids = {row.id for row in flagged_df.collect()}
    assert ids >= set(range(0, 30_000, 30)) and len(ids) <= most_flagged


def test_reads_and_joins_leave_session_config_unchanged(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    QUERIES["player_leaderboard"](session, data_dir("sf0.001")).count()
    assert session.conf.getAll == original_conf


def test_oversized_log_is_split_across_tasks_without_data_loss(spark):
    """Half of the events are spread over many rounds, and the other half are in a single round."""
    session = session_with_config(spark, AGGRESSIVE_SKEW_JOIN_CONF)
    repeats = 1000
    events = []
    for first_round in range(0, 40 * repeats, 40):
        events += [*games.two_round_game(first_round), games.verdict(first_round, 17)]
    events += [games.hit(0, 1, 6, damage=0)] * len(events)
    events_df = make_dataframe(session, "game_events", games.feed_rows(events))
    mappings_df = get_first_valid_mappings(
        make_dataframe(session, "game_mappings", [games.mapping()])
    )

    aggregated_df = aggregate_feed_rounds(events_df, mappings_df)
    partition_stats_df = aggregated_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count(*) rounds"), F.expr("max(size(duels)) duels")
    )
    partition_stats = partition_stats_df.collect()
    assert "skew=true" in get_executed_plan(partition_stats_df)
    assert (
        max(row.rounds for row in partition_stats) < 700
        and max(row.duels for row in partition_stats) == 10
    )
    rounds_df = scratch.materialize(aggregated_df, "rounds")
    expected = [
        (*row[:5], *(repeats * total for total in row[5:8]), *row[8:])
        for row in games.two_round_stats()
    ]
    assert_rows(accepted_stats(summarise_logs(rounds_df)), expected)
    scores_df = (
        round_results(accepted_rounds(rounds_df))
        .select("round_num", "winner_score")
        .dropna()
    )
    assert_rows(scores_df, [(40 * n, n + 1) for n in range(repeats)])


def test_match_load_scans_event_bodies_once(spark):
    session = session_with_config(
        spark, CLUSTER_LIKE_CONFIG | {"spark.sql.maxMetadataStringLength": "1000"}
    )
    plan = get_executed_plan(QUERIES["accepted_stats"](session, data_dir("sf0.001")))
    assert (
        sum("FileScan" in line and "body:string" in line for line in plan.splitlines())
        == 1
    )
    assert "Python" not in plan


def test_lookups_prune_partitions_and_sampling_uses_top_k(spark, tmp_path):
    session = session_with_config(spark, {"spark.sql.maxMetadataStringLength": "1000"})
    stats_table = serving_table(session, str(tmp_path / "stats"))
    stats_table.create(read_input(session, data_dir("sf0.001"), "stored_stats"))
    scout = Scout(
        stats_table.read(),
        region_table(session, str(tmp_path / "regions")).read_or_empty(),
    )
    partition_filters, pushed_filters = get_executed_plan(
        scout.player_stats([1, 2], "world-tier")
    ).split("PushedFilters")
    assert "= world-tier" in partition_filters.split("PartitionFilters")[1]
    assert "In(player_id, [1,2])" in pushed_filters and "team_id" not in pushed_filters
    assert "TakeOrderedAndProject" in get_executed_plan(scout.shortlist(seed=1))
    requests = [
        games.request(1, league_alias=league, player_ids=[1])
        for league in ("world-tier", "nowhere")
    ]
    plan = get_executed_plan(
        lookup_stats(
            make_dataframe(session, "team_requests", requests), stats_table.read()
        )
    )
    assert "= world-tier" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    session = session_with_config(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    with scratch.temporarily_stored(session.range(5), "numbers") as numbers_df:
        assert numbers_df.count() == 5 and list(tmp_path.rglob("part-*"))
    assert not list(tmp_path.rglob("part-*"))


def test_load_feed_cleans_up_scratch_tables(spark, tmp_path):
    session = session_with_config(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path / "shared"))
    events_df = make_dataframe(
        session, "game_events", games.feed_rows(games.two_round_game())
    )
    mappings_df = make_dataframe(session, "game_mappings", [games.mapping()])
    stats_df = load_feed(
        events_df, mappings_df, f"{tmp_path}/stats", f"{tmp_path}/reports"
    )
    assert stats_df.count() == 20 and not list((tmp_path / "shared").rglob("part-*"))
    assert scratch.materialize(stats_df, "later").count() == 20


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.application_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory, written_plans):
    folder = write_inputs(tmp_path_factory.mktemp("empty"))

    def run_query(name):
        with written_plans() as plans:
            result_df = QUERIES[name](spark, folder)
        return [*plans, get_executed_plan(result_df)], result_df.count()

    yield from start_cases(
        request, "test_empty_tables_give_no_rows_and_no_plan_pairs_all_rows", run_query
    )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - {"compose_open_team"}))
def test_empty_tables_give_no_rows_and_no_plan_pairs_all_rows(
    request, empty_runs, name
):
    plans, row_count = empty_runs[request.node.nodeid].result()
    assert row_count == 0
    assert_scalable(*plans)
