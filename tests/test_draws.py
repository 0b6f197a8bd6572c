"""Random sampling has no fixed result, so these tests check the invariants of any uniform sample."""

from collections import Counter, defaultdict

import pytest

from scoutline.jobs.team_building import compose_teams, unfulfilled_requests_table
from scoutline.operators import draws
from scoutline.plans.dataset import Dataset
from scoutline.plans.definitions import build_sql_definition
from scoutline.plans.scouting import queries
from tests.support.compare import assert_rows, connect_duckdb
from tests.support.folders import make_dataframe
from tests.support.games import request, stats_row


@pytest.fixture(scope="module")
def pools(odd_dir):
    """Map each request ID in the fuzz dataset to its league, requested size, league pool and regional pool."""
    connection = connect_duckdb(odd_dir)
    players = connection.sql(build_sql_definition("players_in_league")).fetchall()
    regions = set(connection.sql(build_sql_definition("player_regions")).fetchall())
    requests = connection.sql(
        "SELECT request_id, league_alias, league_region, num_players FROM team_requests"
    ).fetchall()
    pools_by_request = {}
    for request_id, league, region, num_players in requests:
        league_pool = {player for alias, player in players if league in (None, alias)}
        pools_by_request[request_id] = (
            league,
            num_players,
            league_pool,
            {p for p in league_pool if region is None or (region, p) in regions},
        )
    return pools_by_request


def group_by_request(df):
    grouped = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row[:2]):
        grouped[row.request_id].append(row)
    return grouped


def assert_valid_sample(rows, pool, sample_size):
    assert [row[1] for row in rows] == list(range(1, sample_size + 1))
    assert len({row.player_id for row in rows} & pool) == sample_size
    assert all(row.pool_size == len(pool) for row in rows)


def test_each_request_returns_exact_sample_size_or_rejection_reason(
    cluster, odd_dir, pools
):
    results = group_by_request(queries.random_players(cluster, odd_dir))
    statuses = set()
    for request_id, (league, num_players, pool, _) in pools.items():
        pool = set() if league is None else pool
        num_players = 10 if num_players is None else num_players
        rejections = {
            "unknown_league": not pool,
            "nothing_asked": num_players <= 0,
            "not_enough_players": num_players > len(pool),
        }
        status = next(
            (reason for reason, applies in rejections.items() if applies), "ok"
        )
        statuses.add(status)
        if status == "ok":
            assert_valid_sample(results[request_id], pool, num_players)
        else:
            assert results[request_id] == [(request_id, 0, None, status, len(pool))]
    assert len(statuses) == 4


def test_shortlists_are_sampled_from_pool_and_deterministic_per_seed(
    spark, cluster, odd_dir, pools
):
    shortlists = group_by_request(queries.candidate_shortlist(cluster, odd_dir))
    for request_id, (*_, pool) in pools.items():
        assert_valid_sample(shortlists.get(request_id, []), pool, min(len(pool), 10))
    assert group_by_request(queries.candidate_shortlist(spark, odd_dir)) == shortlists
    assert (
        group_by_request(queries.candidate_shortlist(spark, odd_dir, seed=None))
        != shortlists
    )


def test_sampling_is_uniform_regardless_of_game_count(spark):
    rows = [
        stats_row(game, player) for player in range(6) for game in range(1 + 9 * player)
    ]
    stats_df = make_dataframe(spark, "stored_stats", rows)
    requests_df = make_dataframe(
        spark,
        "team_requests",
        [request(n, league_alias="north", num_players=3) for n in range(6000)],
    )
    samples = group_by_request(draws.random_players(requests_df, stats_df, seed=1))
    counts = Counter(
        frozenset(row.player_id for row in rows) for rows in samples.values()
    )
    # Chi-squared test: with 19 degrees of freedom, the critical value at p = 0.001 is about 44.
    assert (
        len(counts) == 20
        and sum((count - 300) ** 2 / 300 for count in counts.values()) < 44
    )


def test_samples_entire_pool_across_multiple_blocks(cluster):
    pool_size = 2 * draws.DRAWS_PER_BLOCK + 1
    stats_df = make_dataframe(
        cluster,
        "stored_stats",
        [stats_row(player=player) for player in range(pool_size)],
    )
    requests_df = make_dataframe(
        cluster,
        "team_requests",
        [request(1, league_alias="north", num_players=pool_size)],
    )
    assert_valid_sample(
        group_by_request(draws.random_players(requests_df, stats_df))[1],
        set(range(pool_size)),
        pool_size,
    )


def test_compose_teams_selects_top_ranked_players_from_shortlist(
    cluster, odd_dir, pools, tmp_path
):
    dataset = Dataset(cluster, odd_dir)
    inputs = dataset["team_requests"], dataset["stored_stats"], dataset.regions()
    teams = group_by_request(
        compose_teams(*inputs, str(tmp_path), shortlist_size=7, seed=3)
    )
    expected_metrics = {
        row[:2]: row[2:5]
        for row in connect_duckdb(odd_dir)
        .sql(build_sql_definition("scoped_form"))
        .fetchall()
    }
    expected_unfulfilled = []
    for request_id, (league, _, league_pool, pool) in pools.items():
        rows = teams.get(request_id, [])
        if len(pool) < 5:
            assert not rows
            expected_unfulfilled.append(
                (request_id, "too_few" if league_pool else "unknown_league", len(pool))
            )
            continue
        assert_valid_sample(rows, pool, min(len(pool), 7))
        assert all(
            row[3:6] == pytest.approx(expected_metrics[league, row.player_id])
            for row in rows
        )
        assert rows == sorted(
            rows,
            key=lambda row: (
                -row.kills_per_game,
                -row.net_damage_per_game,
                row.player_id,
            ),
        )
        assert [row.team_rank for row in rows if row.selected] == [1, 2, 3, 4, 5]
    assert teams
    assert_rows(
        unfulfilled_requests_table(cluster, str(tmp_path)).read(), expected_unfulfilled
    )
