"""Tests for the stats and master data reports, using small synthetic datasets with hand-computed results."""

import pytest

from scoutline.plans.index import QUERIES
from tests.support import games
from tests.support.compare import assert_rows
from tests.support.folders import write_inputs
from tests.support.games import GAME, TOURNAMENT, stats_row, two_round_stats
from tests.support.side_by_side import start_cases

ATTACKING = "attacking team"
DEFENDING = "defending team"
EMPTY_PLAYER_FORM = (0, None, None, None)

# Player 1 belongs to both ISLES and WEST, player 2 to WEST, and player 3 to no region.
MASTER_TABLES = {
    "leagues": [
        ("10", "Ten", "ISLES", "north"),
        ("11", "Eleven", "WEST", "north"),
        ("12", "Twelve", "EAST", "south"),
    ],
    "tournaments": [
        (f"{TOURNAMENT}", "10", "Spring", None, None, "north"),
        (f"+{TOURNAMENT}", "10", "Autumn", None, None, "north"),
        ("5", "x", "Winter", None, None, "north"),
    ],
    "teams": [
        ("1", "10", None, "north", 0),
        ("1", "10", "Ants", "north", 1),
        (" 2 ", "11", "Bees", "north", 2),
        ("3", "12", "Cats", "north", 3),
        (None, "10", "Dogs", "north", 4),
    ],
    "players": [
        {"id": player, "home_team_id": team, "league_alias": "north"}
        for player, team in [
            ("1", "1"),
            ("1", "1"),
            ("1", "2"),
            ("2", "2"),
            ("88", "99"),
            ("88", "99"),
            ("89", ""),
        ]
    ],
}
# stats_row positional arguments: game, player, kills, damage dealt, damage taken, team.
FOUR_GAME_TABLES = MASTER_TABLES | {
    "stored_stats": [
        *[stats_row(1, 1, 4, 100, 50, 1, year=2023)] * 2,
        stats_row(1, 1, 2, 40, 60, 1, mode="D", year=2023),
        stats_row(1, 2, 1, 30, 10, 1, year=2023),
        stats_row(1, 3, 7, 120, 170, 2, mode="D", year=2023),
        stats_row(2, 1, 0, 100, 20, 1),
        stats_row(2, 2, 5, 20, 0, 1),
        stats_row(2, 3, 6, 50, 100, 2),
        stats_row(3, 1, 3, 130, 0, 2),
        stats_row(4, 1, 0, 10, 10, 2, mode="D", league="south"),
        stats_row(4, 3, 2, 5, 5, 1, mode="D", league="south"),
    ]
}
# Players tie in pairs on kills. Only player 3 has nonzero net damage.
# All are classified as attackers except player 11 (defence only) and player 1 (no kills).
ELEVEN_PLAYER_TABLES = MASTER_TABLES | {
    "stored_stats": [
        stats_row(1, n, n // 2, 5 * (n == 3), mode="D" if n == 11 else "A")
        for n in range(1, 12)
    ]
    * 2
}


def get_expected_player_form(player_id):
    return 1, float(player_id // 2), 5.0 * (player_id == 3)


def make_tables_with_requests(*requests):
    return ELEVEN_PLAYER_TABLES | {
        "team_requests": [
            games.request(n, **fields) for n, fields in enumerate(requests, 1)
        ]
    }


CASES = {
    "player_leaderboard": (
        FOUR_GAME_TABLES,
        [
            ("north", 3, 1, 170, 270, 13, 2, 6.5, -50.0),
            ("north", 1, 2, 370, 130, 9, 3, 3.0, 80.0),
            ("north", 2, 3, 50, 10, 6, 2, 3.0, 20.0),
            ("south", 3, 1, 5, 5, 2, 1, 2.0, 0.0),
            ("south", 1, 2, 10, 10, 0, 1, 0.0, 0.0),
        ],
    ),
    "head_to_head": (FOUR_GAME_TABLES, [(1, 2, 3, 1, 1, 1, 1, 115, 2024)]),
    "teammate_pairs": (FOUR_GAME_TABLES, [(1, 2, 2, 75.0, 80.0)]),
    "player_team_spells": (
        FOUR_GAME_TABLES,
        [
            (1, 1, "north", 1, 2, 1, 2, "debut", None),
            (1, 2, "north", 2, 1, 3, 3, "transfer", 1),
            (1, 3, "south", 2, 1, 4, 4, "league_move", 2),
            (2, 1, "north", 1, 2, 1, 2, "debut", None),
            (3, 1, "north", 2, 2, 1, 2, "debut", None),
            (3, 2, "south", 1, 1, 4, 4, "league_move", 2),
        ],
    ),
    "player_trend_annotations": (
        FOUR_GAME_TABLES,
        [
            ("north", 1, ATTACKING, 2023, 1, 100, 0, None, "first game"),
            ("north", 1, ATTACKING, 2024, 2, 100, 1, 100.0, "steady"),
            ("north", 1, ATTACKING, 2024, 3, 130, 2, 100.0, "rising"),
            ("north", 1, DEFENDING, 2023, 1, 40, 0, None, "first game"),
            ("north", 2, ATTACKING, 2023, 1, 30, 0, None, "first game"),
            ("north", 2, ATTACKING, 2024, 2, 20, 1, 30.0, "falling"),
            ("north", 3, ATTACKING, 2024, 2, 50, 0, None, "first game"),
            ("north", 3, DEFENDING, 2023, 1, 120, 0, None, "first game"),
            ("south", 1, DEFENDING, 2024, 4, 10, 0, None, "first game"),
            ("south", 3, DEFENDING, 2024, 4, 5, 0, None, "first game"),
        ],
    ),
    "attack_defence_split": (
        FOUR_GAME_TABLES,
        [
            ("north", 2023, 1, 1, 4.0, 100.0, 50.0, 1, 2.0, 40.0, 60.0, 4 / 6),
            ("north", 2023, 2, 1, 1.0, 30.0, 10.0, *EMPTY_PLAYER_FORM, 1.0),
            ("north", 2023, 3, *EMPTY_PLAYER_FORM, 1, 7.0, 120.0, 170.0, 0.0),
            ("north", 2024, 1, 2, 1.5, 115.0, 10.0, *EMPTY_PLAYER_FORM, 1.0),
            ("north", 2024, 2, 1, 5.0, 20.0, 0.0, *EMPTY_PLAYER_FORM, 1.0),
            ("north", 2024, 3, 1, 6.0, 50.0, 100.0, *EMPTY_PLAYER_FORM, 1.0),
            ("south", 2024, 1, *EMPTY_PLAYER_FORM, 1, 0.0, 10.0, 10.0, None),
            ("south", 2024, 3, *EMPTY_PLAYER_FORM, 1, 2.0, 5.0, 5.0, 0.0),
        ],
    ),
    "region_season_rollup": (
        FOUR_GAME_TABLES,
        [
            ("region", "north", 2023, "ISLES", 1, 1, 140, 110, 6),
            ("region", "north", 2023, "WEST", 2, 1, 170, 120, 7),
            ("region", "north", 2023, None, 1, 1, 120, 170, 7),
            ("region", "north", 2024, "ISLES", 1, 2, 230, 20, 3),
            ("region", "north", 2024, "WEST", 2, 2, 250, 20, 8),
            ("region", "north", 2024, None, 1, 1, 50, 100, 6),
            ("region", "south", 2024, "ISLES", 1, 1, 10, 10, 0),
            ("region", "south", 2024, "WEST", 1, 1, 10, 10, 0),
            ("region", "south", 2024, None, 1, 1, 5, 5, 2),
            ("season", "north", 2023, None, 3, 1, 290, 290, 14),
            ("season", "north", 2024, None, 3, 2, 300, 120, 14),
            ("season", "south", 2024, None, 2, 1, 15, 15, 2),
            ("league", "north", None, None, 3, 3, 590, 410, 28),
            ("league", "south", None, None, 2, 1, 15, 15, 2),
            ("all", None, None, None, 3, 4, 605, 425, 30),
        ],
    ),
    "tournament_team_table": (
        FOUR_GAME_TABLES,
        [
            ("north", TOURNAMENT, 1, "Autumn", None, 1, 2, 6.0, 75.0, 1),
            ("north", TOURNAMENT, 2, "Autumn", "Bees", 2, 3, 16 / 3, 10.0, 3),
            ("south", TOURNAMENT, 1, None, None, 1, 1, 2.0, 0.0, 3),
            ("south", TOURNAMENT, 2, None, None, 2, 1, 0.0, 0.0, 1),
        ],
    ),
    "home_team_mismatches": (
        FOUR_GAME_TABLES,
        [(2, 2024, 2, 1, 1, "other_team"), (3, 2024, 4, 1, 0, "unlisted")],
    ),
    "master_data_orphans": (
        MASTER_TABLES,
        [
            ("north", "tournament", 5, None, "no_parent", 1),
            ("north", "team", 3, 12, "other_folder", 1),
            ("north", "team", None, 10, "no_id", 1),
            ("north", "player", 88, 99, "unknown_parent", 2),
            ("north", "player", 89, None, "no_parent", 1),
        ],
    ),
    "stats_table_audit": (
        {
            "stored_stats": [
                *two_round_stats(1),
                *two_round_stats(2) * 2,
                *two_round_stats(3)[:7] * 3,
                *[*two_round_stats(4), stats_row(GAME + 4)],
                *[*two_round_stats(5)[1:], stats_row(GAME + 5)],
            ]
        },
        [
            ("north", 2024, GAME + 1, 20, 20, 2, 10, 0, "ok"),
            ("north", 2024, GAME + 2, 40, 20, 2, 10, 0, "repeated"),
            ("north", 2024, GAME + 3, 21, 7, 1, 4, -350, "short"),
            ("north", 2024, GAME + 4, 21, 21, 3, 11, 0, "excess"),
            ("north", 2024, GAME + 5, 20, 20, 3, 11, 50, "unbalanced"),
        ],
    ),
    "lineup_records": (
        {
            "stored_stats": [
                *[stats_row(1, n, kills=1, dealt=10) for n in range(9, 14)] * 2,
                *(stats_row(2, n, kills=2, taken=4, team=2) for n in range(9, 14)),
                *(stats_row(3, n) for n in range(9, 13)),
                *(stats_row(4, n) for n in range(9, 15)),
            ]
        },
        [("north", "9,10,11,12,13", 2, 2, 7.5, 15.0)],
    ),
    "captains_draft": (
        make_tables_with_requests(
            {"player_ids": [None, *range(13)]}, {"player_ids": [*range(10), 9]}
        ),
        [
            (
                1,
                pick,
                2 - pick % 2,
                pick <= 2,
                player,
                *get_expected_player_form(player),
            )
            for pick, player in enumerate([10, 11, 8, 9, 6, 7, 4, 5, 3, 2], 1)
        ],
    ),
    "replacement_search": (
        make_tables_with_requests(
            {"unavailable_id": 10, "player_ids": [8, None]},
            {"unavailable_id": 10, "league_alias": "north", "league_region": "WEST"},
            {"unavailable_id": 10, "league_alias": "south"},
            *({"unavailable_id": player} for player in (11, 42, None)),
        ),
        [
            (request_id, rank, player, role, *get_expected_player_form(player))
            for request_id, role, candidates in [
                (1, ATTACKING, [9, 6, 7]),
                (2, ATTACKING, [2]),
                (4, DEFENDING, [1]),
            ]
            for rank, player in enumerate(candidates, 1)
        ],
    ),
    "inclusion_evidence": (
        make_tables_with_requests(
            {"player_ids": [3, 3, None, 42]},
            {"player_ids": [10], "league_alias": "north", "year": 2024},
            {"player_ids": [10], "year": 2023},
        ),
        [
            (1, "north", 2024, 3, *get_expected_player_form(3), 3 / 11, 1.0),
            (2, "north", 2024, 10, *get_expected_player_form(10), 1.0, 10 / 11),
        ],
    ),
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    input_dirs = {
        name: write_inputs(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in CASES.items()
    }

    def check_report(name):
        assert_rows(QUERIES[name](spark, input_dirs[name]), CASES[name][1])

    yield from start_cases(
        request, "test_report_has_the_rows_worked_out_by_hand", check_report
    )


@pytest.mark.parametrize("name", CASES)
def test_report_has_the_rows_worked_out_by_hand(request, comparisons, name):
    comparisons[request.node.nodeid].result()
