"""Uniform random sampling of players for batches of requests.

Joining every request to its entire pool would produce requests x pool size rows. Instead, each pool is
indexed once, each request computes only its sampled indices, and a join resolves them to players. Sampling
depends only on the seed, the request id and the pool, so it is deterministic across reruns and task retries.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.functions.chance import shuffled_position
from scoutline.functions.evaluation import evaluate_once
from scoutline.operators.form import value_and_wildcard
from scoutline.operators.ordering import Ordered
from scoutline.operators.skew import skew_join, repartition_for_parallelism

SHORTLIST_SIZE = 10
DRAWS_PER_BLOCK = 10_000


def resolve_seed(seed: int | None) -> int:
    return secrets.randbits(63) if seed is None else seed


def pool_key() -> Column:
    """Build a join key from the league and region filters; null in either field is a wildcard."""
    return F.struct("league_alias", "league_region").alias("pool")


def players_in_league(stats: DataFrame) -> DataFrame:
    """Return the distinct players with stats in each league, across all years."""
    return stats.select("league_alias", "player_id").distinct()


def explode_region_filters(players: DataFrame, regions: DataFrame) -> DataFrame:
    """Explode each player row by matching ``league_region`` filter: each of their regions, plus null (wildcard)."""
    player_regions = regions.groupBy("player_id").agg(
        F.collect_set("league_region").alias("regions")
    )
    filters = F.explode(
        F.array_append(F.coalesce("regions", F.array()), F.lit(None).cast("string"))
    )
    return (
        players.join(player_regions, "player_id", "left")
        .withColumn("league_region", filters)
        .drop("regions")
    )


class Pools:
    """Indexed player pools for sampling, built from distinct ``pool`` and ``player_id`` rows."""

    def __init__(self, members: DataFrame):
        self._members = Ordered.by_range(
            members.select("pool", "player_id"), ["pool"], ["player_id"]
        )

    @classmethod
    def by_league_and_region(
        cls, requests: DataFrame, stats: DataFrame, regions: DataFrame
    ) -> "Pools":
        """Build the pools referenced by at least one request, keyed by ``pool_key``."""
        scoped_players = stats.select(
            value_and_wildcard("league_alias").alias("league_alias"), "player_id"
        ).distinct()
        members = explode_region_filters(scoped_players, regions).select(
            pool_key(), "player_id"
        )
        return cls(
            skew_join(
                members, requests.select(pool_key()).distinct(), ["pool"], "left_semi"
            )
        )

    def with_size(self, requests: DataFrame) -> DataFrame:
        """Add the ``pool_size`` of each request's ``pool``; 0 if the pool does not exist."""
        pool_sizes = self._members.rows.groupBy("pool").agg(
            F.count("*").alias("pool_size")
        )
        return skew_join(requests, pool_sizes, ["pool"], "left").fillna(
            {"pool_size": 0}
        )

    def draw(self, requests: DataFrame, count: Column, seed: int) -> DataFrame:
        """Sample ``count`` distinct players per request, adding ``draw_no`` and ``player_id``. Requires ``pool_size``."""
        # Split large samples into blocks so that they are exploded across multiple tasks.
        block_starts = F.explode(F.sequence(F.lit(1), "count", F.lit(DRAWS_PER_BLOCK)))
        nonempty_requests = requests.withColumn("count", count.cast("bigint")).filter(
            "count > 0"
        )
        blocks = repartition_for_parallelism(
            nonempty_requests.withColumn("start", block_starts), "request_id", "start"
        )
        draw_numbers = F.explode(
            F.sequence(
                "start", F.least(F.col("start") + (DRAWS_PER_BLOCK - 1), "count")
            )
        )
        permutation_key = F.xxhash64(F.lit(seed).cast("bigint"), "request_id")
        member_no = (
            shuffled_position(F.col("draw_no") - 1, F.col("pool_size"), F.col("key"))
            + 1
        )
        draws = blocks.withColumn("key", permutation_key).withColumn(
            "draw_no", draw_numbers
        )
        draws = draws.withColumn("member_no", evaluate_once(member_no))
        sampled = skew_join(
            draws,
            self._members.with_row_number("member_no").rows,
            ["pool", "member_no"],
        )
        return sampled.select(
            *requests.columns, F.col("draw_no").cast("int"), "player_id"
        )


def random_players(
    requests: DataFrame, stats: DataFrame, seed: int | None = None
) -> DataFrame:
    """Sample exactly ``num_players`` from each request's league. A rejected request gets one row with an error status."""
    pools = Pools(players_in_league(stats).withColumnRenamed("league_alias", "pool"))
    sample_size = F.coalesce("num_players", F.lit(SHORTLIST_SIZE))
    status = (
        F.when(F.col("pool_size") == 0, "unknown_league")
        .when(sample_size <= 0, "nothing_asked")
        .when(sample_size > F.col("pool_size"), "not_enough_players")
        .otherwise("ok")
    )
    with_pool_size = pools.with_size(
        requests.selectExpr("request_id", "league_alias AS pool", "num_players")
    )
    validated = with_pool_size.withColumn("status", status)
    sampled = pools.draw(
        validated.filter("status = 'ok'"), sample_size, resolve_seed(seed)
    )
    rejected = validated.filter("status <> 'ok'").withColumn("draw_no", F.lit(0))
    results = sampled.unionByName(rejected, allowMissingColumns=True)
    return results.select("request_id", "draw_no", "player_id", "status", "pool_size")


def sample_shortlists(
    requests: DataFrame,
    stats: DataFrame,
    regions: DataFrame,
    size: int = SHORTLIST_SIZE,
    seed: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the requests with their ``pool_size``, and up to ``size`` players sampled from each request's pool."""
    pools = Pools.by_league_and_region(requests, stats, regions)
    with_pool_size = pools.with_size(
        requests.select("request_id", "league_alias", pool_key())
    )
    sampled = pools.draw(
        with_pool_size, F.least(F.lit(size), "pool_size"), resolve_seed(seed)
    )
    return with_pool_size.drop("pool"), sampled.drop("pool")
