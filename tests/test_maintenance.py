"""Test compaction, upserts and repairs, including recovery from interrupted runs."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scoutline.errors import RowMismatchError
from scoutline.jobs.maintenance import (
    compact,
    repair,
    resume_load,
    get_stored_games,
    upsert_games,
)
from scoutline.jobs.match_load import CheckedLogs
from scoutline.plans.dataset import Dataset
from scoutline.sources.catalog import serving_table, stats_table
from scoutline.sources.filesystem import FileSystem
from scoutline.sources.table import Table
from tests.support import games
from tests.support.compare import assert_rows
from tests.support.crashes import crash_in
from tests.support.folders import (
    list_data_files,
    make_dataframe,
    write_file,
    write_inputs,
)
from tests.support.games import GAME, two_round_stats


@pytest.fixture
def stored(spark, tmp_path):
    """Return a factory that builds a stats table by appending batches of rows."""

    def make_table(*batches):
        table = stats_table(spark, str(tmp_path / "stats"))
        for rows in batches:
            table.append(make_dataframe(spark, "stored_stats", rows))
        return table

    return make_table


def list_season_files(table, year):
    return list_data_files(Path(table.path, f"league_alias=north/year={year}"))


def test_compaction_preserves_rows_in_fewer_size_limited_files(spark, stored, tmp_path):
    batches = [
        two_round_stats(1),
        two_round_stats(1),
        two_round_stats(2) + two_round_stats(3, 2023),
    ]
    staging = stored(*batches)
    serving = replace(serving_table(spark, str(tmp_path / "serving")), rows_per_file=30)
    staged_files = list_data_files(Path(staging.path))
    serving.create(make_dataframe(spark, "stored_stats", two_round_stats(9, 1999)))

    report_df = compact(staging, serving)
    expected_seasons = [
        (2023, 20, 1, 10, 1120, 1120, 10, 1, 1),
        (2024, 60, 2, 10, 3360, 3360, 30, 3, 2),
    ]
    assert_rows(report_df, [("north", *season) for season in expected_seasons])
    assert_rows(serving.read(), [row for rows in batches for row in rows])
    assert list_data_files(Path(staging.path)) == staged_files


def test_compaction_detects_row_loss_and_never_overwrites_source(
    spark, stored, tmp_path, monkeypatch
):
    staging = stored(two_round_stats(1) * 2)
    with pytest.raises(ValueError, match="apart"):
        compact(staging, serving_table(spark, f"file://{tmp_path}"))
    serving = serving_table(spark, str(tmp_path / "serving"))
    original_writer = Table._sized_writer
    serving.create(make_dataframe(spark, "stored_stats", two_round_stats(9)))
    monkeypatch.setattr(
        Table, "_sized_writer", lambda table, df: original_writer(table, df.distinct())
    )
    with pytest.raises(RowMismatchError, match="north"):
        compact(staging, serving)
    assert_rows(serving.read(), two_round_stats(9))


def test_new_serving_table_is_validated_and_published_as_one_directory(
    spark, stored, tmp_path, monkeypatch
):
    rows = two_round_stats(1) * 2 + two_round_stats(2, 2023)
    staging = stored(rows)
    serving = serving_table(spark, str(tmp_path / "serving"))
    original_writer = Table._sized_writer
    with monkeypatch.context() as patch, pytest.raises(RowMismatchError):
        patch.setattr(
            Table,
            "_sized_writer",
            lambda table, df: original_writer(table, df.distinct()),
        )
        compact(staging, serving)
    assert [path.name for path in tmp_path.iterdir()] == ["stats"]

    monkeypatch.setattr(
        Table, "_data_files", lambda *_: pytest.fail("data files were listed")
    )
    compact(staging, serving)
    assert_rows(serving.read(), rows)


def test_compaction_does_not_overwrite_non_table_path(spark, stored, tmp_path):
    notes_path = write_file(tmp_path, "documents/notes.txt", "keep me")
    for path in (notes_path.parent, notes_path):
        with pytest.raises(FileExistsError):
            compact(stored(two_round_stats()), serving_table(spark, str(path)))
    assert notes_path.read_text() == "keep me"


def test_failed_create_leaves_no_table(spark, stored):
    table = stored()
    stats_df = make_dataframe(spark, "stored_stats", two_round_stats())
    with crash_in(FileSystem, "move"):
        table.create(stats_df)
    table.create(stats_df)
    assert_rows(table.read(), two_round_stats())


STALE_ROWS = two_round_stats(1)[:7]
UNTOUCHED_ROWS = two_round_stats(2) * 2 + two_round_stats(1, 2023)
NEW_ROWS = two_round_stats(1) * 2 + two_round_stats(3, league="south")


def test_upsert_replaces_entire_games_and_preserves_unaffected_files(spark, stored):
    table = stored(UNTOUCHED_ROWS[20:])
    unaffected_files = list_data_files(Path(table.path))
    table.append(
        make_dataframe(spark, "stored_stats", STALE_ROWS + UNTOUCHED_ROWS[:20])
    )
    merged_df = upsert_games(table, make_dataframe(spark, "stored_stats", NEW_ROWS))
    expected_rows = [(*row, "kept") for row in UNTOUCHED_ROWS]
    expected_rows += [
        (*row, "replaced" if row[-1] == "north" else "inserted") for row in NEW_ROWS
    ]
    assert_rows(merged_df, expected_rows)
    assert len(unaffected_files) == 2 and unaffected_files < list_data_files(
        Path(table.path)
    )
    assert_rows(
        upsert_games(table, make_dataframe(spark, "stored_stats", NEW_ROWS)).drop(
            "origin"
        ),
        UNTOUCHED_ROWS + NEW_ROWS,
    )


@pytest.fixture
def half_merged(spark, stored):
    """Return a table whose upsert crashed between removing a partition's old files and publishing the new ones."""
    table = stored(STALE_ROWS + UNTOUCHED_ROWS)
    with crash_in(Table, "_publish_files"):
        upsert_games(table, make_dataframe(spark, "stored_stats", NEW_ROWS))
    assert not list_season_files(table, 2024)
    return table


def test_interrupted_upsert_completes_on_retry(spark, half_merged):
    assert_rows(
        upsert_games(half_merged, make_dataframe(spark, "stored_stats", NEW_ROWS)).drop(
            "origin"
        ),
        UNTOUCHED_ROWS + NEW_ROWS,
    )


def test_upsert_recovery_preserves_later_append(spark, half_merged):
    half_merged.append(make_dataframe(spark, "stored_stats", two_round_stats(8)))
    half_merged.recover()
    assert_rows(half_merged.read(), UNTOUCHED_ROWS + NEW_ROWS + two_round_stats(8))


def test_compaction_recovers_interrupted_upsert_first(spark, half_merged, tmp_path):
    serving = serving_table(spark, str(tmp_path / "serving"))
    compact(half_merged, serving)
    assert_rows(serving.read(), UNTOUCHED_ROWS + NEW_ROWS)


def test_resume_appends_each_missing_game_atomically_and_exactly_once(spark, stored):
    game_id_by_log = {
        (1, 2024): GAME + 1,
        (2, 2024): GAME + 2,
        (3, 2024): GAME + 2,
        (4, 2023): GAME + 4,
        (5, 2024): GAME + 5,
    }
    feed_rows = [
        row
        for game, year in game_id_by_log
        for row in games.feed_rows(games.two_round_game()[game // 5 :], game, year)
    ]
    mappings = [
        games.mapping(game, esports_game_id=str(game_id))
        for (game, _), game_id in game_id_by_log.items()
    ]
    logs_df = CheckedLogs.from_feed(
        make_dataframe(spark, "game_events", feed_rows),
        make_dataframe(spark, "game_mappings", mappings),
    ).logs
    table = stored(STALE_ROWS)

    with crash_in(FileSystem, "move", call=2):
        resume_load(table, logs_df)
    assert Counter(row.esports_game_id - GAME for row in table.read().collect()) in (
        {1: 7, 4: 20},
        {1: 7, 2: 40},
    )

    report_df = resume_load(table, logs_df).select(
        "platform_game_id", "action", "table_rows"
    )
    expected_actions = [
        ("present", 7),
        ("appended", 40),
        ("appended", 40),
        ("present", 20),
        ("rejected", 0),
    ]
    assert_rows(
        report_df,
        [(f"srv:{game}", *action) for game, action in enumerate(expected_actions, 1)],
    )
    resume_load(table, logs_df)
    assert_rows(
        table.read(), STALE_ROWS + two_round_stats(2) * 2 + two_round_stats(4, 2023)
    )


def test_resume_does_not_parse_events_of_stored_games(spark, stored, tmp_path):
    feed_rows = [
        row for game in (1, 2) for row in games.feed_rows(games.two_round_game(), game)
    ]
    dataset = Dataset(
        spark,
        write_inputs(
            tmp_path,
            game_events=feed_rows,
            game_mappings=[games.mapping(1), games.mapping(2)],
        ),
    )
    guarded_body = F.expr(
        "IF(platform_game_id = 'srv:1', raise_error('a stored game was read'), body)"
    )
    table = stored(STALE_ROWS)
    feed_df = dataset["game_events"].withColumn("body", guarded_body)
    checked_logs = CheckedLogs.from_feed(
        feed_df, dataset["game_mappings"], stored=get_stored_games(table)
    )
    report_df = resume_load(table, checked_logs.logs).select(
        "platform_game_id", "action", "table_rows"
    )
    assert_rows(report_df, [("srv:1", "present", 7), ("srv:2", "appended", 20)])


@pytest.mark.parametrize("crash", [None, "_swap", "_publish_replacement"])
def test_repair_deduplicates_and_quarantines_incomplete_games(
    spark, stored, tmp_path, crash
):
    incomplete_game_rows = (
        two_round_stats(2)[:7] + two_round_stats(4, 2022, "a=b/c")[:3]
    )
    table = stored(
        two_round_stats(1) * 3 + incomplete_game_rows * 2 + two_round_stats(3, 2023)
    )
    quarantine = stats_table(spark, str(tmp_path / "quarantine"))
    valid_season_files = list_season_files(table, 2023)
    if crash:
        with crash_in(Table, crash):
            repair(table, quarantine)
    assert_rows(
        repair(table, quarantine), two_round_stats(1) + two_round_stats(3, 2023)
    )
    assert_rows(quarantine.read(), incomplete_game_rows)
    assert list_season_files(table, 2023) == valid_season_files

    files_before = list_data_files(tmp_path)
    repair(table, quarantine)
    assert list_data_files(tmp_path) == files_before


def test_versioned_append_completes_on_retry_and_is_idempotent(spark, stored):
    table = stored()
    rows = two_round_stats(1) + two_round_stats(2, 2023)
    with crash_in(FileSystem, "move", call=2):
        table.append_once(make_dataframe(spark, "stored_stats", rows), "job", 7)
    for _ in range(2):
        table.append_once(make_dataframe(spark, "stored_stats", rows), "job", 7)
    assert_rows(spark.read.parquet(table.path).select(table.columns), rows)
    assert table.versions("job") == [7]
