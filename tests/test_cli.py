import pyarrow.parquet as pq
import pytest

from scoutline.cli import COMMANDS, main
from tests.support import games
from tests.support.compare import assert_rows
from tests.support.folders import (
    make_arrow_table,
    write_file,
    write_inputs,
    write_mapping_file,
)
from tests.support.games import PLAYER


@pytest.mark.parametrize(
    "command", [function.__name__.replace("_", "-") for function in COMMANDS]
)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"scoutline {command}" in capsys.readouterr().out


def test_end_to_end_pipeline_composes_team_from_upstream_files(spark, tmp_path, capsys):
    upstream_dir = tmp_path / "upstream"
    write_mapping_file(upstream_dir, [games.mapping()])
    write_file(upstream_dir, "north/games/2024/srv:1.json.gz", games.two_round_game())
    write_file(
        upstream_dir,
        "north/esports-data/leagues.json.gz",
        [{"league_id": "1", "region": "ISLES"}],
    )
    write_file(
        upstream_dir,
        "north/esports-data/teams.json.gz",
        [{"id": "2", "home_league_id": "1"}],
    )
    players = [{"id": PLAYER + n, "home_team_id": "2"} for n in range(7)]
    write_file(upstream_dir, "north/esports-data/players.json.gz", players)
    commands = [
        "sync {0}/upstream {0}/raw",
        "load-files {0}/raw {0}/stats {0}/reports --years 2024",
        "load-files {0}/raw {0}/stats {0}/reports --mode upsert",
        "load-regions {0}/raw {0}/regions {0}/reports",
        "compact {0}/stats {0}/serving",
        "compose-team {0}/serving {0}/regions --league north --region ISLES --output {0}/team",
        "player-regions {0}/serving {0}/regions 42",
    ]
    for command in commands:
        main([arg.format(tmp_path) for arg in command.split()])
    team_df = spark.read.parquet(str(tmp_path / "team")).select(
        "team_rank", "player_id"
    )
    assert_rows(team_df, enumerate([PLAYER + n for n in (6, 1, 2, 3, 4)], 1))
    assert spark.read.parquet(str(tmp_path / "serving")).count() == 20
    assert "|42       |NULL" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="known leagues are north"):
        main(
            [
                "compose-team",
                f"{tmp_path}/serving",
                f"{tmp_path}/regions",
                "--league",
                "North",
            ]
        )


def test_player_stats_can_be_filtered_by_map(spark, tmp_path):
    map_by_game = {1: "Dunes", 2: "Harbour"}
    event_rows = [
        row
        for game, map_name in map_by_game.items()
        for row in games.feed_rows(
            [games.configuration(1, 17, selectedMap=map_name), *games.two_round_game()],
            game,
        )
    ]
    base_dir = write_inputs(
        tmp_path,
        game_events=event_rows,
        game_mappings=list(map(games.mapping, map_by_game)),
    )
    main(["load-map-stats", base_dir, f"{base_dir}/maps"])
    table_paths = [
        f"{base_dir}/stored_stats.parquet",
        f"{base_dir}/players.parquet",
        f"{base_dir}/maps",
    ]
    main(
        [
            "player-maps",
            *table_paths,
            str(PLAYER + 1),
            "--map",
            "Dunes",
            "--output",
            f"{base_dir}/found",
        ]
    )
    side_stats = [("attacking team", 1, 10, 60, 1), ("defending team", 1, 12, 62, 0)]
    assert_rows(
        spark.read.parquet(f"{base_dir}/found"),
        [("north", 2024, "Dunes", PLAYER + 1, *stats) for stats in side_stats],
    )


def test_queries_and_streams_run_by_name(spark, tmp_path):
    input_dir = write_inputs(tmp_path, stored_stats=games.two_round_stats())
    main(["query", "players_in_league", input_dir, "--output", f"{tmp_path}/pool"])
    landing_dir = tmp_path / "landing/stored_stats.parquet"
    landing_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("stored_stats", games.two_round_stats()),
        landing_dir / "first.parquet",
    )
    main(
        [
            "stream",
            "player-totals",
            str(landing_dir.parent),
            f"{tmp_path}/job",
            "--output",
            f"{tmp_path}/totals",
        ]
    )
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("pool", "totals")
    ] == [10, 10]
