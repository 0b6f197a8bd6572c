"""Test loading master data from files. The records are synthetic."""

import pytest

from scoutline.jobs.master_load import (
    invalid_ids_table,
    load_player_regions,
    read_master_table,
)
from scoutline.operators.mappings import rejected_mappings, get_first_valid_mappings
from scoutline.sources.catalog import read_regions, region_table
from scoutline.sources.raw_zone import RawZone
from tests.support.compare import assert_rows
from tests.support.folders import list_data_files, write_file
from tests.support.games import PLAYER
from tests.support.sessions import session_with_config


@pytest.fixture
def raw_root(tmp_path):
    player = {
        "id": PLAYER + 1,
        "home_team_id": " 20 ",
        "handle": "ash",
        "first_name": "A",
        "status": "active",
    }
    files = {
        "north/esports-data/leagues.json": [
            {"league_id": "1", "name": "One", "region": "ISLES", "logo": {}}
        ],
        "north/esports-data/teams.json.gz": [
            {"id": "20", "home_league_id": "1", "name": "Zebras"},
            {"id": "020", "home_league_id": 1, "name": "Ants"},
            {"id": "21", "home_league_id": "2", "name": "Strays"},
        ],
        "north/esports-data/players.json": [
            player,
            player,
            {"id": "x", "home_team_id": "21"},
        ],
        "north/esports-data/players.json.gz": [player],
        "south/esports-data/leagues.json": [
            {"league_id": "2", "name": "Two", "region": "ISLES"}
        ],
        "south/esports-data/tournaments.json": [
            {"id": "8", "league_id": "2"},
            {"id": "9", "league_id": "2"},
        ],
        "south/esports-data/teams.json": [{"id": "20", "home_league_id": "2"}],
        "south/esports-data/players.json": [player],
    }
    for path, content in files.items():
        write_file(tmp_path / "raw", path, content)
    return str(tmp_path / "raw")


def test_region_load_creates_table_and_fails_if_it_exists(spark, raw_root, tmp_path):
    target_path = str(tmp_path / "regions")
    reports_path = str(tmp_path / "reports")
    assert_rows(
        load_player_regions(spark, raw_root, target_path, reports_path),
        [("ISLES", PLAYER + 1)] * 2,
    )
    assert_rows(read_regions(region_table(spark, target_path)), [("ISLES", PLAYER + 1)])
    assert_rows(
        invalid_ids_table(spark, reports_path).read(),
        [("north", "players", "id", "x", 1)],
    )

    files_before = list_data_files(tmp_path)
    with pytest.raises(FileExistsError):
        load_player_regions(spark, raw_root, target_path, reports_path, ["north"])
    assert list_data_files(tmp_path) == files_before


def test_master_table_keeps_first_team_name_and_leagues_without_tournaments(
    spark, raw_root, tmp_path
):
    master_df = read_master_table(spark, raw_root, str(tmp_path / "reports"))
    actual_df = master_df.select(
        "league_alias", "tournament_id", "team_name", "player_name", "player_is_active"
    )
    south_rows = [
        ("south", tournament_id, None, None, True) for tournament_id in (8, 9)
    ]
    assert_rows(actual_df, [("north", None, "Zebras", None, True), *south_rows])


@pytest.mark.parametrize("split_bytes", ["7", "128m"])
def test_schema_mismatch_does_not_affect_other_records(spark, tmp_path, split_bytes):
    spark = session_with_config(
        spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
    )
    base_record = {
        "platformGameId": "srv:1",
        "esportsGameId": PLAYER + 1,
        "tournamentId": "2",
        "teamMapping": {},
    }
    records = [
        5,
        None,
        {**base_record, "participantMapping": [1]},
        {**base_record, "participantMapping": {"1": PLAYER + 2}},
    ]
    write_file(tmp_path, "north/esports-data/mapping_data.json", records)
    mappings_df = RawZone(spark, str(tmp_path)).mapping_records()
    assert_rows(
        get_first_valid_mappings(mappings_df).selectExpr(
            "esports_game_id", "player_slots[1]"
        ),
        [(PLAYER + 1, PLAYER + 2)],
    )
    assert_rows(
        rejected_mappings(mappings_df).select("file_pos", "reason"),
        [(pos, "missing_field") for pos in range(3)],
    )


def test_truncated_master_file_raises(spark, tmp_path):
    write_file(tmp_path, "north/esports-data/teams.json", '[{"id": "1"}')
    with pytest.raises(ValueError, match="Not a JSON array.*teams.json"):
        RawZone(spark, str(tmp_path)).master_records("teams").collect()


def test_missing_root_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        RawZone(spark, str(tmp_path / "nowhere")).mapping_records()
