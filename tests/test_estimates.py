"""Compare sketch estimates and approximate quantiles with exact results."""

from bisect import bisect_left, bisect_right

from scoutline.operators.rollups import (
    estimate_distinct_counts,
    build_tournament_sketches,
)
from scoutline.plans.stats.queries import (
    approx_damage_quantiles,
    approx_distinct_players,
)
from scoutline.sources.inputs import read_input
from tests.support.compare import data_dir, connect_duckdb, collect_sorted_rows


def test_distinct_estimates_are_within_tolerance_at_every_rollup_level(cluster):
    input_dir = data_dir("sf0.1")
    exact_result = connect_duckdb(input_dir).sql("""
        SELECT league_alias, year, tournament_id, count(*), count(DISTINCT player_id), count(DISTINCT esports_game_id)
        FROM stored_stats GROUP BY ROLLUP (league_alias, year, tournament_id)
    """)
    exact_counts = {row[:3]: row[3:] for row in exact_result.fetchall()}
    estimates = approx_distinct_players(cluster, input_dir).collect()
    assert len(estimates) == len(exact_counts)
    for level, *group_key, row_count, players, games in estimates:
        exact_row_count, *distinct_counts = exact_counts[tuple(group_key)]
        assert (
            level == ["tournament", "season", "league", "all"][group_key.count(None)]
            and row_count == exact_row_count
        )
        assert all(
            abs(estimate - expected) <= max(2, 0.05 * expected)
            for estimate, expected in zip((players, games), distinct_counts)
        )


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark, cluster):
    def collect_estimates(stats_df):
        return collect_sorted_rows(
            estimate_distinct_counts(build_tournament_sketches(stats_df)).drop(
                "row_count"
            )
        )

    baseline_df, cluster_df = (
        read_input(session, data_dir("sf0.1"), "stored_stats")
        for session in (spark, cluster)
    )
    assert collect_estimates(
        cluster_df.union(cluster_df).orderBy("damage_dealt").repartition(5)
    ) == collect_estimates(baseline_df)


def test_quantiles_are_input_values_within_one_percent_rank_error(cluster, odd_dir):
    for input_dir in (data_dir("sf0.1"), odd_dir):
        exact_result = connect_duckdb(input_dir).sql("""
            SELECT league_alias, year, team_mode, list(damage_dealt ORDER BY damage_dealt)
            FROM (SELECT DISTINCT * FROM stored_stats) GROUP BY ALL
        """)
        values_by_group = {row[:3]: row[3] for row in exact_result.fetchall()}
        quantiles = approx_damage_quantiles(cluster, input_dir).collect()
        assert len(quantiles) == 6 * len(values_by_group)
        for *group_key, percentile, row_count, value in quantiles:
            values = values_by_group[tuple(group_key)]
            assert row_count == len(values) and value in values
            assert bisect_left(values, value) <= (percentile + 1) / 100 * row_count
            assert bisect_right(values, value) >= (percentile - 1) / 100 * row_count
