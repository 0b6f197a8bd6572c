"""Exact and approximate aggregates at several levels of granularity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.functions.aggregates import sum_columns
from scoutline.operators.skew import skew_join
from scoutline.schemas import MEASURES, SEASON_KEY

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14
PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _rollup_level(finest_level: str) -> Column:
    """Return the name of a row's level in a rollup over league, year and one more column."""
    return F.lit([finest_level, "season", "league", "all"])[
        F.bit_count(F.grouping_id())
    ].alias("level")


def region_season_rollup(stats: DataFrame, regions: DataFrame) -> DataFrame:
    """Aggregate players, games and measures by region and season, with season, league and grand totals.

    A standard rollup would double-count a player with two regions in every subtotal, so each row is exploded
    into its grouping sets instead. Players and games are counted separately, each after reducing the stats
    to the grain that count needs.
    """
    group_cols = ["level", *SEASON_KEY, "league_region"]
    player_regions = regions.groupBy("player_id").agg(
        F.sort_array(F.collect_set("league_region")).alias("regions")
    )
    grouping_sets_sql = """
        inline(
            transform(IF(size(regions) > 0, regions, array(NULL)),
                region -> struct('region' AS level, league_alias, year, region AS league_region))
            || array(
                struct('season' AS level, league_alias, year, NULL AS league_region),
                struct('league' AS level, league_alias, NULL AS year, NULL AS league_region),
                struct('all' AS level, NULL AS league_alias, NULL AS year, NULL AS league_region)))
    """
    player_seasons = (
        stats.distinct().groupBy(*SEASON_KEY, "player_id").agg(*sum_columns(*MEASURES))
    )
    player_totals = (
        player_seasons.join(player_regions, "player_id", "left")
        .selectExpr(grouping_sets_sql, "player_id", *MEASURES)
        .groupBy(group_cols)
        .agg(F.count_distinct("player_id").alias("players"), *sum_columns(*MEASURES))
    )
    game_counts = (
        skew_join(stats, player_regions, ["player_id"], "left")
        .select(*SEASON_KEY, "esports_game_id", "regions")
        .distinct()
        .selectExpr(grouping_sets_sql, "esports_game_id")
        .groupBy(group_cols)
        .agg(F.count_distinct("esports_game_id").alias("games"))
    )
    return (
        player_totals.unionByName(game_counts, allowMissingColumns=True)
        .groupBy(group_cols)
        .agg(*sum_columns("players", "games", *MEASURES))
    )


def build_tournament_sketches(stats: DataFrame) -> DataFrame:
    """Return the row count and mergeable HyperLogLog sketches of players and games per season and tournament."""
    return stats.groupBy(*SEASON_KEY, "tournament_id").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("player_id", HLL_LG_CONFIG_K).alias("players"),
        F.hll_sketch_agg("esports_game_id", HLL_LG_CONFIG_K).alias("games"),
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate a sketch's cardinality. The self-union makes the estimate independent of insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players and games per tournament, season, league and overall, using only the sketches."""
    estimates = [
        _estimate_cardinality(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ["players", "games"]
    ]
    rollup = sketches.rollup(*SEASON_KEY, "tournament_id").agg(
        _rollup_level("tournament"), *sum_columns("row_count"), *estimates
    )
    return rollup.select(
        "level",
        *SEASON_KEY,
        "tournament_id",
        "row_count",
        "approx_players",
        "approx_games",
    )


def estimate_damage_quantiles(
    stats: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of damage dealt per player and game, by season and side."""
    probabilities = [percentile / 100 for percentile in percentiles]
    side_stats = (
        stats.distinct()
        .groupBy(*SEASON_KEY, "team_mode")
        .agg(
            F.lit(list(percentiles)).alias("pct"),
            F.count("*").alias("row_count"),
            F.percentile_approx("damage_dealt", probabilities, QUANTILE_ACCURACY).alias(
                "damage_dealt"
            ),
        )
    )
    quantiles = side_stats.select(
        *SEASON_KEY,
        "team_mode",
        "row_count",
        F.inline(F.arrays_zip("pct", "damage_dealt")),
    )
    return quantiles.select(
        *SEASON_KEY, "team_mode", "pct", "row_count", "damage_dealt"
    )
