"""Tests for the round, kill and map reports, using logs small enough to verify by hand."""

from statistics import correlation

import pytest

from scoutline.jobs.round_reports import write_round_reports
from scoutline.plans.matches.queries import log_mapping_coverage
from scoutline.plans.rounds.queries import (
    lineup_best_maps,
    map_stats_lookup,
    player_map_lookup,
    player_map_stats,
    win_factors,
)
from tests.support.compare import assert_rows
from tests.support.folders import make_dataframe, write_inputs
from tests.support.games import (
    GAME,
    PLAYER,
    configuration,
    feed_rows,
    game_verdict,
    hit,
    mapping,
    request,
    two_round_game,
    two_round_stats,
    verdict,
)

LOG_KEY = ("north", 2024, "srv:1")


def make_kill_event(causer, victim, damage, millis):
    return hit(
        13,
        causer,
        victim,
        damage,
        True,
        wallTime=f"2024-05-01T12:00:{millis / 1000:06.3f}Z",
    )


def ids(*slots):
    return [PLAYER + slot for slot in slots]


# Round 13 lists player 1 twice and omits player 10. Its first enemy kill is event 30.
EVENTS = [
    *two_round_game(),
    verdict(1, 17),
    verdict(2, 17),
    configuration(13, 17, {17: [1, 1, 2, 3, 4, 5], 18: [6, 7, 8, 9]}),
    *[
        hit(13, 5, 5, 3, True),
        hit(13, 4, 5, 4, True),
        hit(13, 10, 1, 5),
        hit(13, 1, 10, 6, True),
        hit(13, 2, 6, 7),
    ],
    *[make_kill_event(1, 6, 8, millis=0)] * 2,
    make_kill_event(7, 1, 9, millis=0),
    make_kill_event(2, 7, 10, millis=3000),
    make_kill_event(8, 2, 11, millis=6001),
    make_kill_event(3, 8, 12, millis=6000),
    hit(13, 9, 3, 13, True),
    verdict(13, 18),
]


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    rejected_rows = feed_rows([*EVENTS, hit(1, None, 6)], game=2)
    events_df = make_dataframe(spark, "game_events", feed_rows(EVENTS) + rejected_rows)
    mappings_df = make_dataframe(spark, "game_mappings", [mapping(1), mapping(2)])
    tables = write_round_reports(
        events_df, mappings_df, str(tmp_path_factory.mktemp("reports"))
    )
    return {name: table.read() for name, table in tables.items()}


def test_trade_kill_window_is_0_to_3000_ms_inclusive(reports):
    assert_rows(
        reports["trade_kills"],
        [(*LOG_KEY, 30, 13, *ids(1, 6, 7), 0), (*LOG_KEY, 32, 13, *ids(7, 1, 2), 3000)],
    )


def test_opening_duel_ignores_self_kills_team_kills_and_unlisted_players(reports):
    duels = [
        (1, 1, *ids(1, 6), "A", True),
        (2, 17, *ids(6, 1), "A", False),
        (13, 30, *ids(1, 6), "A", False),
    ]
    assert_rows(reports["opening_duels"], [(*LOG_KEY, *duel) for duel in duels])


def test_kill_events_and_roster_entries_are_deduplicated(reports):
    stats_by_slot = dict.fromkeys([1, 3, 7, 8], (3, 2, 2, 0)) | dict.fromkeys(
        [4, 5], (3, 1, 1, 0)
    )
    stats_by_slot |= {
        2: (3, 2, 2, 1),
        6: (3, 1, 2, 0),
        9: (3, 2, 1, 0),
        10: (2, 1, 1, 0),
    }
    assert_rows(
        reports["kills_deaths_assists"],
        [("north", 2024, PLAYER + n, *stats) for n, stats in stats_by_slot.items()],
    )


def test_each_hit_has_exactly_one_target_category(reports):
    enemy_hit_totals = {
        1: (4, 38, 3),
        2: (4, 59, 2),
        3: (3, 74, 2),
        4: (2, 82, 1),
        5: (2, 102, 1),
    }
    enemy_hit_totals |= {
        6: (2, 122, 1),
        7: (3, 151, 2),
        8: (3, 173, 2),
        9: (3, 195, 2),
        10: (2, 202, 1),
    }
    rows = [(n, "enemy", *totals) for n, totals in enemy_hit_totals.items()]
    rows += [
        (5, "self", 1, 3, 1),
        (4, "teammate", 1, 4, 1),
        (10, "uncounted", 1, 5, 0),
        (1, "unknown", 1, 6, 1),
    ]
    assert_rows(
        reports["friendly_fire_report"],
        [("north", PLAYER + n, *rest) for n, *rest in rows],
    )


def test_pistol_rounds_are_compared_with_other_rounds(reports):
    stats_by_slot = {
        1: (2, 1, 7, 1, 1, -0.5),
        6: (2, 1, 0, 1, 0, 0.5),
        10: (1, 0, 0, 1, 0, 0.0),
    }
    stats_by_slot |= dict.fromkeys([2, 3, 4, 5], (2, 1, 2, 1, 1, -0.5)) | dict.fromkeys(
        [7, 8, 9], (2, 1, 1, 1, 0, 0.5)
    )
    assert_rows(
        reports["pistol_round_stats"],
        [("north", PLAYER + n, *stats) for n, stats in stats_by_slot.items()],
    )


@pytest.fixture(scope="module")
def map_dir(tmp_path_factory):
    logs = {1: (2024, "Dunes"), 2: (2024, "Dunes"), 3: (2023, "dunes"), 4: (2024, None)}
    event_rows = [
        row
        for game, (year, map_name) in logs.items()
        for row in feed_rows(
            [*two_round_game(), configuration(1, 17, selectedMap=map_name)], game, year
        )
    ]
    requests = [
        request(1, player_ids=[*ids(1, 1, 6), None, 42]),
        request(2, player_ids=ids(2), league_alias="north", year=2023),
        request(3, player_ids=ids(2), league_alias="North"),
    ]
    tables = {
        "game_events": event_rows,
        "game_mappings": list(map(mapping, logs)),
        "team_requests": requests,
    }
    return write_inputs(tmp_path_factory.mktemp("maps"), **tables)


def test_map_stats_are_grouped_by_exact_map_name(spark, map_dir):
    expected = [
        (
            "north",
            year,
            map_name,
            player,
            mode,
            games,
            games * dealt,
            games * taken,
            games * kills,
        )
        for year, map_name, games in [
            (2024, "Dunes", 2),
            (2023, "dunes", 1),
            (2024, None, 1),
        ]
        for _, _, _, mode, player, dealt, taken, kills, _, _ in two_round_stats()
    ]
    assert_rows(player_map_stats(spark, map_dir), expected)


def test_tied_maps_are_ranked_by_name_and_null_filters_match_all(spark, map_dir):
    expected = [
        (1, "Dunes", 1, 2, 4, 1.0, 0.0),
        (1, "dunes", 2, 2, 2, 1.0, 0.0),
        (2, "dunes", 1, 1, 1, 1.0, -100.0),
    ]
    assert_rows(lineup_best_maps(spark, map_dir), expected)


def test_player_map_lookup_filters_by_map(spark, map_dir):
    side_stats = [(1, "attacking", 20, 120, 2), (1, "defending", 24, 124, 0)]
    side_stats += [(6, "attacking", 124, 24, 2), (6, "defending", 120, 20, 0)]
    expected = [
        (1, "north", 2024, "Dunes", PLAYER + n, f"{side} team", 2, *totals)
        for n, side, *totals in side_stats
    ]
    assert_rows(player_map_lookup(spark, map_dir, "Dunes"), expected)


def test_map_stats_lookup_uses_best_map_per_request(spark, map_dir):
    request_1_stats = [(1, "attacking", 20, 120, 2), (1, "defending", 24, 124, 0)]
    request_1_stats += [(6, "attacking", 124, 24, 2), (6, "defending", 120, 20, 0)]
    request_2_stats = [("attacking", 20, 70, 1), ("defending", 22, 72, 0)]
    expected = [
        (1, "Dunes", "north", 2024, PLAYER + n, f"{side} team", 2, *totals)
        for n, side, *totals in request_1_stats
    ]
    expected += [
        (2, "dunes", "north", 2023, PLAYER + 2, f"{side} team", 1, *totals)
        for side, *totals in request_2_stats
    ]
    assert_rows(map_stats_lookup(spark, map_dir), expected)


def test_win_factors_compare_winners_and_losers_in_decided_games(spark, tmp_path):
    third_team_config = configuration(3, 17, {17: [1], 19: [6]})
    logs = [
        [*EVENTS, game_verdict(18), game_verdict(17), verdict(None, 18)],
        [game_verdict(18), *two_round_game(), verdict(1, 17), verdict(13, 18)],
        two_round_game(),
        [*two_round_game(), game_verdict(17), game_verdict("17")],
        [*two_round_game(), game_verdict(19)],
        [*two_round_game(), third_team_config, game_verdict(17)],
        [*two_round_game(), hit(1, None, 6), game_verdict(17)],
    ]
    event_rows = [
        row for game, events in enumerate(logs) for row in feed_rows(events, game)
    ]
    event_rows += feed_rows([*two_round_game(), game_verdict(17)], year=2023)
    mappings = [
        mapping(game, team_mapping={"17": "1", "18": "2", "19": "3"})
        for game in range(len(logs))
    ]
    # Totals for the two winners, followed by the two losers.
    totals = {
        "pistol_rounds": (1, 0, 1, 1),
        "opening_kills": (2, 1, 1, 1),
        "trades": (1, 0, 1, 0),
        "kills": (15, 5, 8, 5),
        "damage": (390, 810, 843, 310),
    }
    expected = [
        ("north", 2023, factor, 1, 0, 0, 0.0, None)
        for factor in totals
        if factor != "damage"
    ]
    expected.append(("north", 2023, "damage", 1, 0, 1, -500.0, -1.0))
    for factor, values in totals.items():
        margins = [values[0] - values[2], values[1] - values[3]]
        lead_counts = sum(margin > 0 for margin in margins), sum(
            margin < 0 for margin in margins
        )
        expected.append(
            (
                "north",
                2024,
                factor,
                2,
                *lead_counts,
                sum(margins) / 2,
                round(correlation(values, [1, 1, 0, 0]), 9),
            )
        )
    assert_rows(
        win_factors(
            spark,
            write_inputs(tmp_path, game_events=event_rows, game_mappings=mappings),
        ),
        expected,
    )


def test_mapping_coverage_reports_matched_and_unmatched_logs_and_mappings(
    spark, tmp_path
):
    event_rows = [row for game in (1, 2, 3) for row in feed_rows(["cut", "off"], game)]
    file_rows = [
        row
        for game, year in [(1, 2024), (1, 2023), (4, 2024)]
        for row in feed_rows(["[]"], game, year)
    ]
    mappings = [
        mapping(1),
        mapping(2, tournament_id="TBD"),
        mapping(3, "south"),
        mapping(5, esports_game_id=None),
    ]
    folder = write_inputs(
        tmp_path, game_events=event_rows, game_files=file_rows, game_mappings=mappings
    )
    expected = [
        ("north", 2024, "srv:1", True, True, "matched", GAME + 1),
        ("north", 2023, "srv:1", False, True, "matched", GAME + 1),
        ("north", 2024, "srv:2", True, False, "invalid_mapping", None),
        ("north", 2024, "srv:3", True, False, "other_league", None),
        ("north", 2024, "srv:4", False, True, "unmapped", None),
        ("south", None, "srv:3", False, False, "no_log", GAME + 3),
    ]
    assert_rows(log_mapping_coverage(spark, folder), expected)
