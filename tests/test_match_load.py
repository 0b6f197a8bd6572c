"""Test the match load on variations of a game with hand-computed stats. The malformed logs are synthetic."""

import json

import pytest

from scoutline.errors import MalformedLogError
from scoutline.jobs.match_load import (
    CheckedLogs,
    load_feed,
    load_log_files,
    unpack_log_files,
)
from scoutline.operators.quality import explode_summaries
from scoutline.schemas import GAME_KEY, STATS_COLUMNS
from scoutline.sources.catalog import rejected_mappings_table, skipped_games_table
from scoutline.sources.raw_zone import RawZone
from scoutline.sources.tree import Tree
from tests.support import games
from tests.support.compare import assert_rows
from tests.support.folders import make_dataframe, write_file, write_mapping_file
from tests.support.games import (
    PLAYER,
    configuration,
    hit,
    two_round_game,
    two_round_stats,
)

VALID_EVENTS = two_round_game()
HIT_WITHOUT_KILL_FLAG = games.event(
    "damageEvent",
    {"causerId": {"value": 1}, "victimId": {"value": 6}, "damageDealt": 1},
)

SAME_STATS_CASES = {
    "unchanged": VALID_EVENTS,
    "later configuration with the other attacker": [
        *VALID_EVENTS,
        configuration(1, 18),
    ],
    "later configuration with an unmapped slot": [
        *VALID_EVENTS,
        configuration(1, None, {17: [11]}),
    ],
    "earlier configuration without players": [
        configuration(1, 18, {17: [], 18: []}),
        *VALID_EVENTS,
    ],
    "hits before their configuration": VALID_EVENTS[::-1],
    "hit in a round without a roster": [*VALID_EVENTS, hit(3, 1, 6, 500, True)],
    "overflow in a round without a roster": [*VALID_EVENTS, *[hit(3, 1, 6, 9e18)] * 2],
    "null kill flag": [*VALID_EVENTS, hit(1, 1, 6, 0.5, None)],
    "noise and unknown events": [
        {"snapshot": 1},
        {"observerTarget": {}},
        games.event("emote", {}),
        *VALID_EVENTS,
    ],
}
REJECTED_CASES = {
    "two idle players": (
        [event for i, event in enumerate(VALID_EVENTS) if i not in (12, 17)],
        "bad_row_count",
    ),
    "no hits": ([VALID_EVENTS[0]], "empty_side"),
    "no configuration": (VALID_EVENTS[1:11], "empty_side"),
    "hit without causer, in a round without a roster": (
        [*VALID_EVENTS, hit(3, None, 6)],
        "missing_causer",
    ),
    "unmapped victim": ([*VALID_EVENTS, hit(3, None, 11)], "unmapped_slot"),
    "unmapped team": (
        [*VALID_EVENTS, configuration(3, 17, {19: [1]})],
        "unmapped_slot",
    ),
    "roster without attacker": (
        [*VALID_EVENTS, configuration(3, None)],
        "malformed_log",
    ),
    "absent kill flag": ([*VALID_EVENTS, HIT_WITHOUT_KILL_FLAG], "malformed_log"),
    "quoted damage": ([*VALID_EVENTS, hit(1, 1, 11, "12")], "malformed_log"),
    "cut event": ([*VALID_EVENTS, '{"snapshot":{"a":'], "malformed_log"),
    "event with leftovers": (
        [*VALID_EVENTS, '{"snapshot": {}},null]} junk'],
        "malformed_log",
    ),
    "event that opens another array": (
        [*VALID_EVENTS, '{"snapshot": {}},null],"items":[{"snapshot": {}}'],
        "malformed_log",
    ),
    "overflow in one duel": (
        [*VALID_EVENTS, *[hit(1, 1, 6, 9e18)] * 2],
        "malformed_log",
    ),
    "overflow in one round": (
        [*VALID_EVENTS, hit(1, 1, 6, 9e18), hit(1, 1, 7, 9e18)],
        "malformed_log",
    ),
    "overflow over rounds": (
        [*VALID_EVENTS, hit(1, 1, 6, 9e18), configuration(3, 17), hit(3, 2, 6, 9e18)],
        "malformed_log",
    ),
    "payload that is no object": (
        [*VALID_EVENTS, games.event("emote", "{}")],
        "malformed_log",
    ),
}
SELF_DAMAGE_EVENTS = [*VALID_EVENTS, hit(1, 1, 1, 7, True)]
EVENTS_BY_CASE = {
    **SAME_STATS_CASES,
    **{name: events for name, (events, _) in REJECTED_CASES.items()},
    "self-damage": SELF_DAMAGE_EVENTS,
}


@pytest.fixture(scope="module")
def outcomes(spark):
    """Return the status and stats rows for each case. All logs load together, sharing a game ID and players."""
    feed_rows = [
        row
        for name, events in EVENTS_BY_CASE.items()
        for row in games.feed_rows(events, game=name)
    ]
    feed_rows += games.feed_rows(
        REJECTED_CASES["overflow in one duel"][0], game="unmapped"
    )
    mappings = [
        games.mapping(platform_game_id=f"srv:{name}", file_pos=pos)
        for pos, name in enumerate(EVENTS_BY_CASE)
    ]
    logs_df = CheckedLogs.from_feed(
        make_dataframe(spark, "game_events", feed_rows),
        make_dataframe(spark, "game_mappings", mappings),
    ).logs
    results_by_case = {
        log.platform_game_id[4:]: (log.status, []) for log in logs_df.collect()
    }
    for platform_game_id, *row in (
        explode_summaries(logs_df).select("platform_game_id", *STATS_COLUMNS).collect()
    ):
        results_by_case[platform_game_id[4:]][1].append(tuple(row))
    return results_by_case


@pytest.mark.parametrize("case", SAME_STATS_CASES)
def test_valid_edge_cases_leave_stats_unchanged(outcomes, case):
    status, rows = outcomes[case]
    assert status == "ok"
    assert sorted(rows) == sorted(two_round_stats())


@pytest.mark.parametrize("case", REJECTED_CASES)
def test_invalid_logs_get_first_matching_status(outcomes, case):
    assert outcomes[case][0] == REJECTED_CASES[case][1]


def test_self_damage_counts_towards_damage_dealt_damage_taken_and_kills(outcomes):
    assert [
        row[5:8] for row in outcomes["self-damage"][1] if row[3:5] == ("A", PLAYER + 1)
    ] == [(17, 67, 2)]


@pytest.fixture
def raw_root(tmp_path):
    root = tmp_path / "raw [zone] 100%"
    duplicate_mapping = games.mapping(1)
    invalid_mapping = games.mapping(9, tournament_id="TBD")
    write_mapping_file(
        root, [*map(games.mapping, range(1, 9)), duplicate_mapping, invalid_mapping]
    )
    write_mapping_file(root, [games.mapping(1)], league="a+b {c}")
    logs = {
        "north/games/2024/srv:1.json": json.dumps(VALID_EVENTS, indent=2),
        "north/games/2024/srv:1.json.gz": VALID_EVENTS,
        "north/games/2023/srv:1.json.gz": VALID_EVENTS,
        "north/games/2024/srv:2.json.gz": [{"snapshot": {}}, *VALID_EVENTS],
        "north/games/2024/srv:3.json": json.dumps(VALID_EVENTS)[:-1],
        "north/games/2024/srv:4.json": "",
        "north/games/2024/srv:5.json.gz": "",
        "north/games/2024/srv:6.json": [],
        "north/games/2024/srv:9.json": VALID_EVENTS,
        "north/games/2023/srv:3.json": REJECTED_CASES["overflow in one duel"][0],
        "north/games/2023/srv:9.json": REJECTED_CASES["overflow in one duel"][0],
        "north/games/2024/notes.txt": "not a log",
        "north/games/old/srv:2.json": VALID_EVENTS,
        "a+b {c}/games/2024/srv:1.json": VALID_EVENTS,
    }
    for path, content in logs.items():
        write_file(root, path, content)
    truncated_archive = write_file(root, "north/games/2024/srv:7.json.gz", VALID_EVENTS)
    truncated_archive.write_bytes(truncated_archive.read_bytes()[:100])
    return str(root)


def test_loads_raw_zone_and_reports_all_skipped_games(cluster, raw_root, tmp_path):
    reports_path = str(tmp_path / "reports")
    stats_df = load_log_files(cluster, raw_root, str(tmp_path / "stats"), reports_path)
    expected_loaded = [
        (1, 2024, "north"),
        (1, 2023, "north"),
        (2, 2024, "north"),
        (1, 2024, "a+b {c}"),
    ]
    assert_rows(
        stats_df, [row for log in expected_loaded for row in two_round_stats(*log)]
    )
    assert (tmp_path / "stats/league_alias=north/year=2023").is_dir()
    expected_skipped = [
        ("north", 2024, f"srv:{game}", "malformed_log") for game in (3, 4, 5, 7)
    ]
    expected_skipped += [("north", 2023, "srv:3", "malformed_log")]
    expected_skipped += [
        ("north", 2024, "srv:6", "empty_side"),
        ("north", None, "srv:8", "missing_file"),
    ]
    assert_rows(skipped_games_table(cluster, reports_path).read(), expected_skipped)
    rejected_df = (
        rejected_mappings_table(cluster, reports_path)
        .read()
        .select("file_pos", "tournament_id", "reason")
    )
    assert_rows(
        rejected_df, [(8, str(games.TOURNAMENT), "repeated"), (9, "TBD", "bad_id")]
    )


def test_does_not_open_files_of_unmapped_or_stored_games(spark, raw_root, monkeypatch):
    original_chunks = Tree.chunks

    def guarded_chunks(tree, path):
        assert "srv:9" not in path and "north/games/2024/srv:1" not in path
        return original_chunks(tree, path)

    monkeypatch.setattr(Tree, "chunks", guarded_chunks)
    stored_games_df = (
        make_dataframe(spark, "stored_stats", two_round_stats(1))
        .select(GAME_KEY)
        .distinct()
    )
    statuses_df = CheckedLogs.from_files(
        RawZone(spark, raw_root, ["north"]), stored_games_df
    ).statuses()
    actual_df = statuses_df.filter("platform_game_id < 'srv:3'").drop("league_alias")
    assert_rows(
        actual_df,
        [(2024, "srv:1", "present"), (2023, "srv:1", "ok"), (2024, "srv:2", "ok")],
    )


def test_log_text_is_null_only_for_corrupt_archives(spark, raw_root):
    texts_df = (
        RawZone(spark, raw_root, ["north"], [2024])
        .log_texts()
        .selectExpr("path", "length(file_text) > 2")
    )
    expected_by_file = {
        "1.json": True,
        "2.json.gz": True,
        "3.json": True,
        "4.json": False,
        "5.json.gz": False,
        "6.json": False,
    }
    expected_by_file |= {"7.json.gz": None, "9.json": True}
    assert_rows(
        texts_df,
        [
            (f"north/games/2024/srv:{name}", has_events)
            for name, has_events in expected_by_file.items()
        ],
    )


def test_loads_filtered_by_league_and_year_append_to_same_table(
    spark, raw_root, tmp_path
):
    for leagues, years in [
        (["north"], [2023]),
        (["a+b {c}", "nowhere"], None),
        (["north"], [1999]),
    ]:
        paths = raw_root, f"{tmp_path}/stats", f"{tmp_path}/reports"
        stats_df = load_log_files(spark, *paths, leagues, years, table_format="orc")
    assert_rows(
        stats_df, two_round_stats(1, 2023) + two_round_stats(1, 2024, "a+b {c}")
    )


def test_strict_mode_fails_before_anything_is_written(spark, tmp_path):
    feed_df = make_dataframe(
        spark,
        "game_events",
        games.feed_rows(VALID_EVENTS) + games.feed_rows([hit(1, 1, 11)], year=2023),
    )
    load_args = (
        feed_df,
        make_dataframe(spark, "game_mappings", [games.mapping()]),
        f"{tmp_path}/stats",
        f"{tmp_path}/reports",
    )
    with pytest.raises(MalformedLogError, match="north/2023/srv:1: unmapped_slot"):
        load_feed(*load_args, strict=True)
    assert not list(tmp_path.iterdir())
    assert_rows(load_feed(*load_args, years=[2024], strict=True), two_round_stats())


def test_unpack_preserves_positions_and_payloads_and_reports_unreadable_files(
    spark, raw_root, tmp_path
):
    events = unpack_log_files(
        RawZone(spark, raw_root, ["north"], [2024]), str(tmp_path / "reports")
    ).collect()
    assert {event.platform_game_id for event in events} == {"srv:1", "srv:2", "srv:9"}
    second_game_events = sorted(
        event for event in events if event.platform_game_id == "srv:2"
    )
    assert [event.event_pos for event in second_game_events] == list(
        range(1, len(VALID_EVENTS) + 1)
    )
    assert all(
        json.loads(event.payload) == original[event.event_name]
        for event, original in zip(second_game_events, VALID_EVENTS)
    )
    unreadable_df = spark.read.parquet(str(tmp_path / "reports/unreadable_files"))
    assert_rows(
        unreadable_df.select("platform_game_id"),
        [(f"srv:{game}",) for game in (3, 4, 5, 7)],
    )
