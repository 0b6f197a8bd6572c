"""Tests for the incremental warehouse refresh, with new upstream files arriving between runs."""

import pytest

from scoutline.cli import main
from scoutline.jobs.warehouse import Warehouse, refresh_warehouse
from scoutline.sources.filesystem import FileSystem
from scoutline.sources.table import Table
from tests.support.compare import assert_rows
from tests.support.crashes import crash_in
from tests.support.folders import list_data_files, write_file, write_mapping_file
from tests.support.games import mapping, two_round_game, two_round_stats


def make_loaded_rows(game, refresh_no, year=2024):
    return [(*row, f"srv:{game}", refresh_no) for row in two_round_stats(game, year)]


def write_log(root, game, year=2024):
    return write_file(root, f"north/games/{year}/srv:{game}.json.gz", two_round_game())


def test_each_log_is_processed_once_when_mapping_is_available(spark, tmp_path):
    upstream_dir = tmp_path / "upstream"
    warehouse_dir = tmp_path / "warehouse"
    warehouse = Warehouse(spark, str(warehouse_dir), "orc")
    mappings = [mapping(1), mapping(2, tournament_id="TBD"), mapping(3), mapping(4)]
    write_mapping_file(upstream_dir, mappings)
    for game in (1, 2, 9):
        write_log(upstream_dir, game)
    # The empty file and the truncated archive are synthetic test cases.
    write_file(upstream_dir, "north/games/2024/srv:3.json", "")
    archive = write_log(upstream_dir, 4)
    archive.write_bytes(archive.read_bytes()[:-20])
    assert_rows(
        refresh_warehouse(
            spark, str(upstream_dir), str(warehouse_dir), table_format="orc"
        ),
        make_loaded_rows(1, 1),
    )
    assert_rows(warehouse.broken_archives.read(), [("north/games/2024/srv:4.json",)])
    assert_rows(
        warehouse.rejected_mappings.read().select("platform_game_id", "reason"),
        [("srv:2", "bad_id")],
    )

    write_mapping_file(upstream_dir, [*mappings, mapping(2)])
    write_file(warehouse_dir, "raw/north/games/2024/srv:3.json", two_round_game())
    for game, year in [(4, 2024), (1, 2023), (1, 2022)]:
        write_log(upstream_dir, game, year)
    serving_df = refresh_warehouse(
        spark, str(upstream_dir), str(warehouse_dir), ["north"], [2023, 2024], "orc"
    )
    assert_rows(
        serving_df,
        make_loaded_rows(1, 1)
        + make_loaded_rows(1, 2, 2023)
        + make_loaded_rows(2, 2)
        + make_loaded_rows(4, 2),
    )
    assert_rows(
        warehouse.file_statuses().filter("status <> 'ok'"),
        [("north", 2024, "srv:3", "malformed_log", 1)],
    )
    assert len(serving_df.inputFiles()) == 2 and not list(warehouse_dir.rglob("srv:9*"))

    files_before = list_data_files(warehouse_dir / "staging") | list_data_files(
        warehouse_dir / "serving"
    )
    main(
        [
            "refresh",
            str(upstream_dir),
            str(warehouse_dir),
            "--years",
            "2024",
            "--format",
            "orc",
        ]
    )
    assert warehouse.last_refresh() == 3 and warehouse.serving().read().count() == 80
    assert (
        list_data_files(warehouse_dir / "staging")
        | list_data_files(warehouse_dir / "serving")
        == files_before
    )
    assert {file.suffix for file in files_before} == {".orc"}


def test_failed_refresh_leaves_serving_table_unchanged_and_completes_on_retry(
    spark, tmp_path
):
    upstream_dir = tmp_path / "upstream"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(FileNotFoundError):
        warehouse.serving()
    write_mapping_file(upstream_dir, [mapping(1)])
    write_log(upstream_dir, 1)
    warehouse.refresh(str(upstream_dir))

    write_mapping_file(upstream_dir, [mapping(1, esports_game_id="77"), mapping(2)])
    write_log(upstream_dir, 2)
    before_ledger = (Table, "_publish_files", 1)
    before_staging = (Table, "_publish_files", 2)
    before_rename = (FileSystem, "move", 1)
    before_pointer = (FileSystem, "write_text", 1)
    for crash_point in [
        before_ledger,
        before_staging,
        (Table, "create", 1),
        before_rename,
        before_pointer,
    ]:
        with crash_in(*crash_point):
            warehouse.refresh(str(upstream_dir))
        assert_rows(warehouse.serving().read(), make_loaded_rows(1, 1))
    warehouse.refresh(str(upstream_dir))
    for table in (warehouse.staging, warehouse.serving()):
        assert_rows(table.read(), make_loaded_rows(1, 1) + make_loaded_rows(2, 2))
