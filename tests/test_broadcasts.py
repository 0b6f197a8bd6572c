"""Test that tables that grow with the input are never broadcast, regardless of Spark's size estimates."""

from scoutline.jobs.match_load import CheckedLogs
from scoutline.jobs.warehouse import refresh_warehouse
from scoutline.operators.mappings import rejected_mappings
from scoutline.operators.quality import accepted_stats
from scoutline.plans.matches.steps import ledger_with_sides
from scoutline.sources.raw_zone import RawZone
from scoutline.streaming.ingest import LogIngest
from tests.support import folders, games
from tests.support.compare import assert_rows
from tests.support.plans import get_executed_plan


def write_raw_tree(root):
    folders.write_mapping_file(root, [games.mapping()])
    folders.write_file(root, "north/games/2024/srv:1.json", games.two_round_game())
    return str(root)


def assert_games_use_sort_merge_join(*plans):
    joins = [line for plan in plans for line in plan.splitlines() if "Join " in line]
    game_joins = [
        join for join in joins if "platform_game_id" in join or "file_pos" in join
    ]
    assert game_joins and all("SortMergeJoin" in join for join in game_joins)


def test_file_load_parses_mappings_once_and_does_not_broadcast_games(
    spark, tmp_path, written_plans
):
    with written_plans() as plans:
        checked_logs = CheckedLogs.from_files(RawZone(spark, write_raw_tree(tmp_path)))
    report_plans = [
        get_executed_plan(checked_logs.statuses()),
        get_executed_plan(rejected_mappings(checked_logs.records)),
    ]
    assert_games_use_sort_merge_join(*plans, *report_plans)
    assert not any("from_json" in plan for plan in report_plans)
    assert_rows(accepted_stats(checked_logs.logs), games.two_round_stats())


def test_ingest_does_not_broadcast_mappings_or_rounds(spark, tmp_path, written_plans):
    job = LogIngest(spark, str(tmp_path / "job"))
    with written_plans() as plans:
        job.run(write_raw_tree(tmp_path / "raw"))
    assert_games_use_sort_merge_join(*plans)
    assert_rows(job.read(), games.two_round_stats())


def test_hits_join_rosters_without_broadcast(spark, tmp_path):
    tables = {
        "game_events": games.feed_rows(games.two_round_game()),
        "game_mappings": [games.mapping()],
    }
    ledger_df = ledger_with_sides(spark, folders.write_inputs(tmp_path, **tables))
    assert_games_use_sort_merge_join(get_executed_plan(ledger_df))
    assert ledger_df.count() == 40


def test_warehouse_refresh_does_not_broadcast_games(
    spark, tmp_path, written_plans, monkeypatch
):
    # Run the actions sequentially because plans are only captured on the current thread.
    monkeypatch.setattr(
        "scoutline.jobs.warehouse.run_together",
        lambda _, *actions: [action() for action in actions],
    )
    with written_plans() as plans:
        serving_df = refresh_warehouse(
            spark, write_raw_tree(tmp_path / "upstream"), str(tmp_path / "warehouse")
        )
    assert_games_use_sort_merge_join(*plans)
    assert_rows(serving_df, [(*row, "srv:1", 1) for row in games.two_round_stats()])
