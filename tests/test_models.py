"""Validate the models against NumPy reference solutions or held-out seasons."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoutline.models import (
    components,
    forecasts,
    neighbours,
    pagerank,
    ratings,
    styles,
)
from scoutline.models.profiles import PROFILE_COLUMNS, build_player_profiles
from scoutline.plans.definitions import build_sql_definition
from scoutline.plans.models import queries
from scoutline.sources.inputs import read_input
from tests.support import games
from tests.support.compare import (
    assert_rows,
    data_dir,
    connect_duckdb,
    collect_sorted_rows,
)
from tests.support.folders import make_dataframe, write_inputs
from tests.support.games import PLAYER, stats_row
from tests.support.sessions import session_with_config


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir(request.param)


def select(folder, definition, query):
    return (
        connect_duckdb(folder)
        .sql(f"WITH defined AS ({build_sql_definition(definition)}) {query}")
        .fetchall()
    )


def build_design_matrix(rows):
    """Return the sorted entities and a design matrix with one +1/-1 row per pair of entity lists."""
    entities = sorted({entity for sides in rows for side in sides for entity in side})
    return entities, np.array(
        [
            [(e in positive) - (e in negative) for e in entities]
            for positive, negative in rows
        ],
        dtype=float,
    )


def compute_expected_strengths(folder):
    game_rows = select(
        folder,
        "two_team_games",
        "SELECT [team_a], [team_b], (sign(kills) + 1) / 2 FROM defined",
    )
    teams, design = build_design_matrix([row[:2] for row in game_rows])
    scores, rating = np.array([row[2] for row in game_rows]), np.zeros(len(teams))
    for _ in range(30):
        win_probs = 1 / (1 + np.exp(-design @ rating))
        hessian = design.T * (win_probs * (1 - win_probs)) @ design + np.eye(len(teams))
        rating += np.linalg.solve(hessian, design.T @ (scores - win_probs) - rating)
    totals = (design > 0).T @ scores + (design < 0).T @ (1 - scores)
    return [
        (*row, pytest.approx(np.exp(r), rel=0.01))
        for *row, r in zip(teams, abs(design).sum(0), totals, rating)
    ]


def compute_expected_impacts(folder):
    lineup_columns = ", ".join(
        f"list(player_id) FILTER (team_id = {team})" for team in ("team_a", "team_b")
    )
    game_key = "league_alias, year, esports_game_id"
    lineups_sql = f"SELECT {lineup_columns}, kills FROM defined JOIN stored_stats USING ({game_key}) GROUP BY {game_key}, kills"
    game_rows = select(folder, "two_team_games", lineups_sql)
    players, design = build_design_matrix([row[:2] for row in game_rows])
    impacts = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(players)),
        design.T @ [row[2] for row in game_rows],
    )
    game_counts = Counter(
        player
        for lineup_a, lineup_b, _ in game_rows
        for player in {*lineup_a, *lineup_b}
    )
    return [
        (player, game_counts[player], pytest.approx(impact, abs=0.02))
        for player, impact in zip(players, impacts)
    ]


def test_team_strengths_match_reference_solution(spark, folder):
    assert sorted(
        map(tuple, queries.team_strength_ratings(spark, folder).collect())
    ) == compute_expected_strengths(folder)


def test_player_impacts_match_reference_solution(spark, folder):
    assert sorted(
        map(tuple, queries.player_impact_model(spark, folder).collect())
    ) == compute_expected_impacts(folder)


def test_ratings_match_reference_with_broadcast_disabled(cluster, tmp_path):
    # Team 1 is unbeaten, 4 and 5 only tie with each other, and player 0 is listed for every team.
    results = [(1, 2, 9), (1, 2, 3), (1, 3, 4), (2, 3, -2), (4, 5, 0)]
    stats = [
        stats_row(game, player, kills if player else 0, team=team)
        for game, (team_a, team_b, margin) in enumerate(results)
        for team, kills in [(team_a, 10 + margin), (team_b, 10)]
        for player in (0, team)
    ]
    folder = write_inputs(tmp_path, stored_stats=stats)
    stats_df = read_input(cluster, folder, "stored_stats")
    assert sorted(
        map(tuple, ratings.fit_team_strengths(stats_df).collect())
    ) == compute_expected_strengths(folder)
    assert sorted(
        map(tuple, ratings.fit_player_impacts(stats_df).collect())
    ) == compute_expected_impacts(folder)


def test_player_impacts_converge_quickly_with_nearly_collinear_teammates(
    spark, tmp_path, monkeypatch
):
    # Four synthetic teams of six, where the substitute occasionally replaces a starter.
    rng, stats = random.Random(3), []
    for game in range(1500):
        for team in rng.sample(range(4), 2):
            benched = rng.choices(range(6), [1, 4 + team, 15, 40 + 9 * team, 150, 500])[
                0
            ]
            players = (slot for slot in range(6) if slot != benched)
            stats += [
                stats_row(
                    game, 10 * team + n, rng.randrange(5 + 3 * n + team), team=team
                )
                for n in players
            ]
    folder = write_inputs(tmp_path, stored_stats=stats)
    monkeypatch.setattr("scoutline.models.effects.MAX_STEPS", 16)
    assert sorted(
        map(tuple, queries.player_impact_model(spark, folder).collect())
    ) == compute_expected_impacts(folder)


def compute_expected_page_ranks(edges):
    victims, causers, weights = np.array(edges).T
    players, (sources, targets) = np.unique([victims, causers], return_inverse=True)
    kills, deaths = (
        np.bincount(endpoints, weights, len(players))
        for endpoints in (targets, sources)
    )
    scores = np.ones(len(players))
    for _ in range(300):
        contributions = np.bincount(
            targets, weights * scores[sources] / deaths[sources], len(players)
        )
        scores = (
            0.15
            + 0.85 * contributions
            + 0.85 * scores[deaths == 0].sum() / len(players)
        )
    return [
        (*row, pytest.approx(score, rel=0.001))
        for *row, score in zip(players, kills, deaths, scores)
    ]


def test_duel_ranks_match_reference_pagerank(spark):
    folder = data_dir("sf0.01")
    kills_sql = """SELECT victim_id, causer_id, count(*) FROM defined
        WHERE is_kill = 1 AND victim_id <> causer_id GROUP BY ALL"""
    expected = compute_expected_page_ranks(select(folder, "sided_hits", kills_sql))
    assert (
        sorted(map(tuple, queries.duel_graph_rank(spark, folder).collect())) == expected
    )


def test_pagerank_handles_chains_cycles_hubs_and_dangling_nodes(cluster):
    chain = [(n, n + 1, 1) for n in range(12)]
    cycle = [(20 + n, 20 + (n + 1) % 5, 2) for n in range(5)]
    edges = [
        *chain,
        *cycle,
        *((n, 20, n) for n in range(30, 60)),
        *((5, n, 1) for n in range(100, 21_000)),
    ]
    ranks_df = pagerank.compute_duel_pagerank(
        cluster.createDataFrame(
            edges, "victim_id bigint, causer_id bigint, kills bigint"
        )
    )
    assert sorted(map(tuple, ranks_df.collect())) == compute_expected_page_ranks(edges)


def test_teammate_components_span_long_chains_and_hubs_but_exclude_opponents(cluster):
    chain = random.Random(2).sample(range(1000, 2000), 300)
    lineups = [*zip(chain, chain[1:]), *((99, n) for n in range(50)), (500,)]
    stats = [
        stats_row(game, player)
        for game, lineup in enumerate(lineups)
        for player in lineup
    ]
    components_df = components.find_teammate_components(
        make_dataframe(cluster, "stored_stats", [*stats, stats_row(0, 501, team=2)])
    )
    groups = [chain, [99, *range(50)], [500], [501]]
    expected = [
        (player, min(group), len(group)) for group in groups for player in group
    ]
    assert_rows(components_df, expected)


def test_components_are_merged_across_the_chunks_of_a_partition(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 1)
    session = session_with_config(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    )
    edges_df = session.createDataFrame(
        [(9, 1), (9, 2), (9, 3), (8, 3), (8, 4), (7, 6)], "child bigint, parent bigint"
    )
    assert_rows(
        components.find_connected_components(edges_df),
        [(7, 6), *((child, 1) for child in (2, 3, 4, 8, 9))],
    )


def test_teammate_components_match_set_union_reference(spark, folder):
    lineups_sql = "SELECT list(player_id) FROM defined GROUP BY league_alias, year, esports_game_id, team_id"
    groups = []
    for (lineup,) in select(folder, "distinct_stats", lineups_sql):
        overlapping = [group for group in groups if not group.isdisjoint(lineup)]
        groups = [group for group in groups if group not in overlapping] + [
            set(lineup).union(*overlapping)
        ]
    expected = [
        (player, min(group), len(group)) for group in groups for player in group
    ]
    assert_rows(queries.teammate_components(spark, folder), expected)


def compute_expected_profiles(folder):
    totals_sql = """SELECT player_id, count(DISTINCT esports_game_id) AS games,
        sum(players_killed * (team_mode = 'A')::INT),
        sum(players_killed * (team_mode <> 'A')::INT), sum(damage_dealt), sum(damage_taken)
        FROM defined GROUP BY 1 HAVING games >= 5 ORDER BY 1"""
    rows = select(folder, "distinct_stats", totals_sql)
    rates = np.array([[total / row[1] for total in row[2:]] for row in rows])
    return [row[0] for row in rows], (rates - rates.mean(axis=0)) / rates.std(axis=0)


def compute_expected_neighbours(ids, points):
    for player, point in zip(ids, points):
        candidates = sorted(
            pair
            for pair in zip(np.linalg.norm(points - point, axis=1).tolist(), ids)
            if pair[1] != player
        )
        yield from (
            (player, rank, neighbour, distance)
            for rank, (distance, neighbour) in enumerate(candidates[:5], 1)
        )


def test_similar_players_match_brute_force_nearest_neighbours(spark):
    folder = data_dir("sf0.1")
    assert_rows(
        queries.similar_players(spark, folder),
        compute_expected_neighbours(*compute_expected_profiles(folder)),
    )


@pytest.mark.parametrize("count", [1, 3, 400])
def test_neighbours_are_exact_with_small_cells_ties_and_duplicate_profiles(
    cluster, count
):
    points = np.random.default_rng(1).integers(0, 5, (count, 4)).astype(float)
    points[::3] = 2.0
    rows = [(player, *point) for player, point in enumerate(points.tolist())]
    neighbours_df = neighbours.find_similar_players(
        cluster.createDataFrame(rows, ["player_id", *PROFILE_COLUMNS]),
        players_per_cell=4,
    )
    assert_rows(neighbours_df, compute_expected_neighbours(range(count), points))


def compute_min_kmeans_cost(points, restarts=30):
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_style_clusters_are_compact_converged_and_deterministic(spark, cluster):
    folder = data_dir("sf0.01")
    ids, points = compute_expected_profiles(folder)
    rows = sorted(queries.player_style_clusters(spark, folder).collect())
    labels = np.array([row.cluster_id for row in rows])
    assert [row.player_id for row in rows] == ids and set(labels) == {0, 1, 2, 3}
    distances = np.linalg.norm(
        points[:, None] - [points[labels == n].mean(axis=0) for n in range(4)], axis=2
    )
    assigned_distances = distances[np.arange(len(ids)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 1.05 * compute_min_kmeans_cost(points)
    rerun_rows = sorted(queries.player_style_clusters(cluster, folder).collect())
    assert [row.cluster_id for row in rerun_rows] == labels.tolist()


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_rare_profiles_get_separate_clusters_among_many_duplicates(spark, distinct):
    kills = [0] * 200 + [1, 2, 900][: distinct - 1]
    stats_df = make_dataframe(
        spark,
        "stored_stats",
        [stats_row(game, *player) for player in enumerate(kills) for game in range(5)],
    )
    clusters = styles.cluster_play_styles(build_player_profiles(stats_df)).collect()
    assert {row.cluster_id for row in clusters} == set(range(distinct))
    assert all(row.distance == pytest.approx(0, abs=1e-9) for row in clusters)


def test_kills_forecast_beats_mean_baseline_without_data_leakage(spark):
    folder = data_dir("sf0.01")
    kills_per_game_sql = "SELECT year, sum(players_killed) FROM defined GROUP BY league_alias, year, esports_game_id, player_id"
    years, kills = np.array(select(folder, "distinct_stats", kills_per_game_sql)).T
    forecast_df = queries.kills_forecast(spark, folder)
    actual, predicted = np.array([row[-2:] for row in forecast_df.collect()]).T
    assert sorted(actual) == sorted(kills[years == 2024])
    assert np.mean((predicted - actual) ** 2) <= 0.85 * np.mean(
        (kills[years < 2024].mean() - actual) ** 2
    )

    masked_columns = {
        name: F.expr(f"IF(year = 2024, 7, {name})")
        for name in ["players_killed", "damage_dealt"]
    }
    masked_forecast_df = forecasts.forecast_kills(
        read_input(spark, folder, "stored_stats").withColumns(masked_columns)
    )
    assert_rows(
        masked_forecast_df.drop("actual_kills"),
        collect_sorted_rows(forecast_df.drop("actual_kills")),
    )


def test_round_win_probabilities_beat_base_rate(spark):
    folder = data_dir("sf0.01")
    outcomes_sql = "SELECT year, converted = (killer_side = 'A') FROM defined WHERE converted IS NOT NULL"
    years, outcomes = np.array(select(folder, "opening_duels", outcomes_sql)).T
    actual, win_probs = np.array(
        [row[-2:] for row in queries.round_win_model(spark, folder).collect()]
    ).T
    assert (
        sorted(actual) == sorted(outcomes[years == 2024])
        and 0 < win_probs.min()
        and win_probs.max() < 1
    )
    assert np.mean((win_probs - actual) ** 2) <= 0.98 * np.mean(
        (outcomes[years < 2024].mean() - actual) ** 2
    )


@pytest.fixture
def one_game(tmp_path):
    """Write inputs for a game in which player 1 assists and trades kills in the rounds their team wins."""
    events = games.two_round_game()
    event_time = {"wallTime": "2024-01-01T00:00:00.000Z"}
    for n in range(3, 14):
        hits = [
            games.hit(n, 1, 7),
            games.hit(n, 6, 2, kill=True, **event_time),
            games.hit(n, 1, 6, kill=True, **event_time),
        ]
        events += [
            games.configuration(n, 17),
            *hits,
            games.hit(n, 3, 7, kill=True),
            games.verdict(n, 17),
        ]
    ids = [PLAYER + n for n in (6, 3, 2, 1, 99)]
    requests = [
        games.request(1, player_ids=ids),
        games.request(2, year=1999, player_ids=ids),
    ]
    tables = {
        "game_mappings": [games.mapping()],
        "team_requests": requests,
        "stored_stats": games.two_round_stats(),
    }
    return write_inputs(tmp_path, game_events=games.feed_rows(events), **tables)


def test_forecasts_fall_back_to_defaults_without_training_data(spark, one_game):
    assert {
        row.predicted_kills for row in queries.kills_forecast(spark, one_game).collect()
    } == {0.0}
    assert [
        row.win_probability
        for row in queries.round_win_model(spark, one_game).collect()
    ] == [0.5] * 11


def test_player_with_most_trades_and_assists_is_likely_leader(spark, one_game):
    rows = sorted(
        queries.leadership_signals(spark, one_game).collect(),
        key=lambda row: row.leader_rank,
    )
    ranks = [(row.request_id, row.leader_rank, row.is_likely_leader) for row in rows]
    assert ranks == [(1, n, n == 1) for n in range(1, 5)]
    assert rows[0].player_id == PLAYER + 1 and rows[0].rounds == 11
    assert (
        rows[0].trade_rate > rows[1].trade_rate
        and rows[0].assist_rate > rows[1].assist_rate
    )
