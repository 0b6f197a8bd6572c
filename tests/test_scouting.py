import pytest

from scoutline.errors import NotEnoughPlayersError, UnknownLeagueError
from scoutline.jobs.team_building import (
    pick_regional_teams,
    pick_teams,
    undersized_regions_table,
    unfulfilled_requests_table,
)
from scoutline.plans.scouting.queries import (
    assign_team_roles,
    compose_open_team,
    scouted_player_stats,
    staffed_teams,
    team_recommendations,
)
from scoutline.schemas import PLAYER_REGIONS_SCHEMA
from scoutline.scouting import Scout
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.folders import make_dataframe, write_inputs
from tests.support.games import request, stats_row

# Players 2 and 3 tie on every metric, player 4 beats them on net damage, and player 1's row is duplicated.
STATS = [
    *[stats_row(player=1, kills=3)] * 2,
    *(stats_row(player=player, kills=5) for player in (3, 2)),
    stats_row(player=4, kills=5, dealt=10),
    stats_row(player=5, kills=9, mode="D", year=2023),
    stats_row(player=6, kills=4),
    stats_row(player=7, kills=50, league="south"),
]
REGIONS = [*(("ISLES", player) for player in range(1, 6)), ("WEST", 1)]


@pytest.fixture(scope="module")
def scout(spark):
    return Scout(
        make_dataframe(spark, "stored_stats", STATS),
        spark.createDataFrame(REGIONS, PLAYER_REGIONS_SCHEMA),
    )


def test_stats_lookup(scout):
    assert_rows(
        scout.player_stats([5, 5, 7, 99], "north"),
        [(2023, 1, 5, 0, 0, 9, "defending team")],
    )
    assert scout.player_stats([1, 5, 7], year=2024).count() == 3
    assert (
        scout.player_stats([], "north").isEmpty()
        and scout.player_stats([1], "nowhere").isEmpty()
    )


def test_request_without_league_matches_players_in_all_leagues(spark, tmp_path):
    requests = [
        request(1, player_ids=[7, 6]),
        request(2, league_alias="north", player_ids=[6, 4]),
    ]
    requests.append(request(3, league_alias="south", player_ids=[2]))
    result_df = scouted_player_stats(
        spark, write_inputs(tmp_path, stored_stats=STATS, team_requests=requests)
    )
    assert_rows(
        result_df.select("player_id", "players_killed"), [(4, 5), (6, 4), (7, 50)]
    )


def test_replacements_match_player_on_dominant_kill_side(scout):
    assert_rows(
        scout.replacements(4, [2], "north").select("choice_rank", "player_id"),
        [(1, 3), (2, 6), (3, 1)],
    )
    assert_rows(
        scout.replacements(4, region="WEST").select("choice_rank", "player_id"),
        [(1, 1)],
    )


def test_briefing_compares_replacements_with_missing_player(scout):
    player_metrics = [
        (4, 5.0, 10.0, 1.0, 1.0),
        (3, 5.0, 0.0, 1.0, 0.8),
        (6, 4.0, 0.0, 0.4, 0.8),
        (1, 3.0, 0.0, 0.2, 0.8),
    ]
    expected = [
        (
            rank,
            "ok",
            player,
            "north",
            2024,
            1,
            kills,
            net_damage,
            *percentiles,
            kills - 5,
            net_damage - 10,
        )
        for rank, (player, kills, net_damage, *percentiles) in enumerate(player_metrics)
    ]
    assert_rows(scout.briefing(4, [2], "north"), expected)


def test_briefing_reports_reason_when_no_replacement_is_found(scout):
    assert_rows(
        scout.briefing(7, league="north"), [(0, "unknown_player", 7, *[None] * 9)]
    )
    assert_rows(scout.briefing(5, year=2024), [(0, "no_candidate", 5, *[None] * 9)])


def test_evidence_returns_season_stats_and_percentiles(scout):
    assert_rows(
        scout.evidence([6], "north"), [("north", 2024, 6, 1, 4.0, 0.0, 2 / 5, 4 / 5)]
    )


def test_region_lookup_keeps_unknown_and_duplicate_ids(scout):
    regions_df = scout.players_region([1, 2, 2, 99])
    assert_rows(
        regions_df, [(1, "ISLES"), (1, "WEST"), (2, "ISLES"), (2, "ISLES"), (99, None)]
    )
    assert scout.players_region([]).isEmpty()


def test_random_players_distinguishes_too_few_players_from_unknown_league(scout):
    assert_rows(scout.random_players("north", 6), [(player,) for player in range(1, 7)])
    assert scout.random_players("north", -1).isEmpty()
    with pytest.raises(NotEnoughPlayersError, match="7 players, but north has 6"):
        scout.random_players("north", 7)
    with pytest.raises(UnknownLeagueError, match="north, south"):
        scout.random_players("North", 1)


def test_shortlist_is_deterministic_per_seed_and_covers_all_players_across_seeds(scout):
    shortlists = [
        collect_sorted_rows(scout.shortlist(size=3, seed=seed))
        for seed in [1, *range(1, 10)]
    ]
    assert shortlists[0] == shortlists[1]
    assert {player for shortlist in shortlists for (player,) in shortlist} == set(
        range(1, 8)
    )


def test_team_is_ranked_by_kills_then_net_damage_then_id(scout):
    assert [row.player_id for row in sorted(scout.compose_team("north").collect())] == [
        5,
        4,
        2,
        3,
        6,
    ]
    assert [
        row.player_id for row in sorted(scout.compose_team(region="ISLES").collect())
    ] == [5, 4, 2, 3, 1]
    with pytest.raises(NotEnoughPlayersError):
        scout.pick_team([1, 2, 3, 4, 7], "north")


def test_open_team_is_selected_from_all_leagues(spark, tmp_path):
    team_df = compose_open_team(spark, write_inputs(tmp_path, stored_stats=STATS))
    assert [row.player_id for row in sorted(team_df.collect())] == [7, 5, 4, 2, 3]


def test_unfulfilled_requests_and_undersized_regions_are_reported(
    spark, scout, tmp_path
):
    request_params = {
        1: ("north", [1, 2, 3, 4, 5]),
        2: ("north", [1, 1, 2, 3, 4, 7]),
        3: ("west", [1]),
        4: (None, None),
    }
    rows = [
        request(n, league_alias=league, player_ids=ids)
        for n, (league, ids) in request_params.items()
    ]
    requests_df = make_dataframe(spark, "team_requests", rows)
    assert {
        row.request_id
        for row in pick_teams(requests_df, scout.stats, str(tmp_path)).collect()
    } == {1}
    unfulfilled_df = unfulfilled_requests_table(spark, str(tmp_path)).read()
    assert_rows(
        unfulfilled_df, [(2, "too_few", 4), (3, "unknown_league", 0), (4, "too_few", 0)]
    )
    assert pick_regional_teams(scout.stats, scout.regions, str(tmp_path)).count() == 5
    assert_rows(
        undersized_regions_table(spark, str(tmp_path)).read(), [("north", "WEST", 1)]
    )


# Attack kills, defence kills, damage dealt and damage taken for players 0 to 4.
SPECIALIST_STATS_BY_ROLE = {
    "duelist": (20, 5, 2000, 2500),
    "sentinel": (5, 20, 2000, 2500),
    "initiator": (2, 2, 2000, 2500),
    "controller": (5, 5, 500, 600),
    "flex": (12, 12, 4000, 2000),
}


def make_specialist_and_weak_player_stats():
    stats = [stats_row(player=player, kills=1) for player in range(5, 10)]
    for player, (attack_kills, defence_kills, dealt, taken) in enumerate(
        SPECIALIST_STATS_BY_ROLE.values()
    ):
        stats += [
            stats_row(1, player, attack_kills, dealt, taken),
            stats_row(1, player, defence_kills, mode="D"),
        ]
    return stats


def test_staffed_team_includes_roles_and_reasons(spark, scout, tmp_path):
    stats = make_specialist_and_weak_player_stats()
    requests = [request(1), request(2, league_alias="west")]
    batch_team_df = staffed_teams(
        spark, write_inputs(tmp_path, stored_stats=stats, team_requests=requests)
    )
    for team_df in (
        batch_team_df,
        Scout(make_dataframe(spark, "stored_stats", stats), scout.regions).staff_team(
            "north"
        ),
    ):
        rows = sorted(
            team_df.select("player_id", "team_rank", "role", "reason").collect()
        )
        assert [row[:3] for row in rows] == list(
            zip(range(5), [1, 2, 5, 4, 3], SPECIALIST_STATS_BY_ROLE)
        )
        assert (
            rows[1].reason
            == "holds sites: 20.0 defence kills per game against a team mean of 8.8"
        )


def test_recommendations_return_team_or_failure_reason_per_request(spark, tmp_path):
    stats = [
        *make_specialist_and_weak_player_stats(),
        stats_row(player=1, league="south"),
    ]
    requests = [
        request(n, league_alias=league)
        for n, league in enumerate(["north", "south", "west"], 1)
    ]
    requests.append(request(4, league_region="MOON"))
    recommendations = collect_sorted_rows(
        team_recommendations(
            spark, write_inputs(tmp_path, stored_stats=stats, team_requests=requests)
        )
    )
    team = [
        (0, "duelist", 20),
        (1, "sentinel", 20),
        (4, "flex", 2000),
        (3, "controller", 600),
        (2, "initiator", 500),
    ]
    fulfilled = [
        (1, rank, "ok", 10, "0,1,2,3,4,5,6,7,8,9", *player)
        for rank, player in enumerate(team, 1)
    ]
    unfulfilled = [
        (2, 0, "too_few", 1),
        (3, 0, "unknown_league", 0),
        (4, 0, "too_few", 0),
    ]
    assert [row[:8] for row in recommendations[:5]] == fulfilled
    assert recommendations[0][9] == pytest.approx(
        sum(row[8] for row in recommendations[:5]) / 5
    )
    assert recommendations[5:] == [(*row, *[None] * 7) for row in unfulfilled]


def test_roles_are_assigned_to_best_fitting_players(spark, tmp_path):
    stats = make_specialist_and_weak_player_stats()
    requests = [
        request(n, player_ids=list(ids))
        for n, ids in enumerate([range(5), range(5, 10), [1]], 1)
    ]
    rows = assign_team_roles(
        spark, write_inputs(tmp_path, stored_stats=stats, team_requests=requests)
    ).collect()
    specialist_team, uniform_team = (
        {row.role: row for row in rows if row.request_id == request_id}
        for request_id in (1, 2)
    )
    assert len(rows) == 10 and set(uniform_team) == set(SPECIALIST_STATS_BY_ROLE)
    assert [
        specialist_team[role].player_id for role in SPECIALIST_STATS_BY_ROLE
    ] == list(range(5))
    assert (
        specialist_team["duelist"].reason
        == "opens sites: 20.0 attack kills per game against a team mean of 8.8"
    )
    assert specialist_team["flex"].team_fit > 1 and uniform_team["flex"].team_fit == 0
