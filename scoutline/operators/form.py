"""Form: per-game performance metrics used to rank players and teams. Depends only on ids and stats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.functions.aggregates import sum_columns
from scoutline.functions.chance import hypergeometric_cdf
from scoutline.functions.game import net_damage, is_attacking
from scoutline.operators.ordering import Ordered
from scoutline.operators.skew import skew_join
from scoutline.schemas import MEASURES, SEASON_KEY, TEAM_SIZE

FORM_COLUMNS = ["games", "kills_per_game", "net_damage_per_game"]


def ranking_order(tie_break: str = "player_id") -> list[Column]:
    """Return the sort order for team selection: kills per game, then net damage per game, then lowest id."""
    return [F.desc("kills_per_game"), F.desc("net_damage_per_game"), F.asc(tie_break)]


def with_rates(totals: DataFrame) -> DataFrame:
    games = F.col("games")
    return totals.withColumns(
        {
            "kills_per_game": F.col("players_killed") / games,
            "net_damage_per_game": net_damage() / games,
        }
    )


def aggregate_form(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate totals, ``attack_kills`` and ``FORM_COLUMNS`` per key. Callers must drop rerun duplicates first."""
    totals = stats.groupBy(*keys).agg(
        *sum_columns(*MEASURES),
        F.sum(F.when(is_attacking(), F.col("players_killed")).otherwise(0)).alias(
            "attack_kills"
        ),
        F.count_distinct("esports_game_id").alias("games"),
    )
    return with_rates(totals)


def league_scope_key(league: Column | str = "league_alias") -> Column:
    """Wrap a league filter in a struct to make it a null-safe join key. Null means all leagues."""
    return F.named_struct(F.lit("league_alias"), league).alias("scope")


def value_and_wildcard(column_name: str) -> Column:
    """Explode a column into the two filter values that match the row: its own value and null (wildcard)."""
    return F.explode(F.array(column_name, F.lit(None)))


def aggregate_form_by_scope(stats: DataFrame) -> DataFrame:
    """Aggregate each player's form per league and across all leagues, keyed by ``league_scope_key``."""
    scoped = stats.distinct().withColumn(
        "league_alias", value_and_wildcard("league_alias")
    )
    return (
        aggregate_form(scoped, ["league_alias", "player_id"])
        .select(league_scope_key(), "*")
        .drop("league_alias")
    )


def _rank_within_leagues(stats: DataFrame) -> Ordered:
    form = aggregate_form(stats.distinct(), ["league_alias", "player_id"]).drop(
        "attack_kills"
    )
    return Ordered.by_range(form, ["league_alias"], ranking_order())


def build_leaderboard(stats: DataFrame) -> DataFrame:
    """Rank all players in each league by form, as ``league_rank``."""
    ranked = _rank_within_leagues(stats).with_row_number("league_rank").rows
    return ranked.select(
        "league_alias", "player_id", "league_rank", *MEASURES, *FORM_COLUMNS
    )


def compute_selection_probabilities(
    stats: DataFrame, shortlist_sizes: Sequence[int] = (5, 10, 20)
) -> DataFrame:
    """Compute each player's exact probability of being on a random shortlist, and of also ranking in its top five."""
    ranking = _rank_within_leagues(stats)
    pool_size = F.col("pool_size")
    rank = F.col("league_rank")
    pools = (
        ranking.rows.groupBy("league_alias")
        .agg(F.count("*").alias("pool_size"))
        .filter(pool_size >= TEAM_SIZE)
    )

    players = skew_join(
        ranking.with_row_number("league_rank").rows, pools, ["league_alias"]
    )
    players = players.withColumns({"better": rank - 1, "worse": pool_size - rank})
    # A shortlisted player is selected unless at least TEAM_SIZE higher-ranked players are also sampled.
    selection_probs = {
        f"{size}": hypergeometric_cdf(TEAM_SIZE - 1, "better", "worse", size - 1)
        for size in shortlist_sizes
    }
    unpivoted = players.withColumns(selection_probs).unpivot(
        players.columns, list(selection_probs), "size", "picked"
    )
    return unpivoted.selectExpr(
        "league_alias",
        "int(size) AS shortlist_size",
        "player_id",
        "league_rank",
        "pool_size",
        "least(shortlist_size, pool_size) / pool_size AS shortlist_chance",
        "shortlist_chance * picked AS team_chance",
    )


def compute_season_percentiles(stats: DataFrame) -> DataFrame:
    """Compute each player's season form and percentiles: the fraction of that season's players at or below their value."""
    player_key = [*SEASON_KEY, "player_id"]
    measure_key = [*SEASON_KEY, "measure"]
    form = aggregate_form(stats.distinct(), player_key).select(
        *player_key, *FORM_COLUMNS
    )
    unpivoted = form.selectExpr(
        "*",
        "stack(2, 'kills', kills_per_game, 'net', net_damage_per_game) AS (measure, value)",
    )
    # Ties can be arbitrarily large, so also sort by id to spread them across partitions, then take each tie's max rank.
    players = Ordered.by_range(unpivoted, measure_key, ["value", "player_id"])
    ranked = players.with_row_number("rank").rows
    max_ranks = ranked.groupBy(*measure_key, "value").agg(
        F.max("rank").alias("at_most")
    )
    player_counts = players.rows.groupBy(measure_key).agg(F.count("*").alias("players"))
    cume_dist = skew_join(max_ranks, player_counts, measure_key).selectExpr(
        *measure_key, "value", "at_most / players AS share"
    )
    percentiles = [
        F.max(F.when(F.col("measure") == measure, F.col("share"))).alias(
            f"{measure}_percentile"
        )
        for measure in ("kills", "net")
    ]
    return (
        skew_join(players.rows, cume_dist, [*measure_key, "value"])
        .groupBy(*player_key, *FORM_COLUMNS)
        .agg(*percentiles)
    )
