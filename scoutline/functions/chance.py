"""Seeded permutations and exact sampling probabilities."""

from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F

SHUFFLE_ROUNDS = 64


def shuffled_position(position: Column, size: Column, seed: Column) -> Column:
    """Map ``position`` to its index in the permutation of ``0 .. size - 1`` determined by ``seed``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up the positions
    and swaps each pair pseudorandomly, so distinct positions never collide. Each draw can therefore be
    computed independently, without materializing the pool.
    """

    def swap_or_not(current: Column, round_num: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, round_num), size) - current, size)
        return F.when(
            F.xxhash64(seed, round_num, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)),
        position.cast("bigint"),
        swap_or_not,
    )


def hypergeometric_cdf(k: int, successes: str, failures: str, num_draws: int) -> Column:
    """Return the probability of at most ``k`` successes when sampling without replacement.

    ``successes`` and ``failures`` name columns of population counts. If the population is no larger than
    ``num_draws``, every item is drawn. Both tails of the hypergeometric distribution are expanded into SQL
    arithmetic, and the smaller one is used to preserve precision for probabilities near 0 or 1.
    """

    def draw_probability(count_col: str, num_drawn: int, draw_idx: int) -> str:
        return f"(greatest({count_col} - {num_drawn}, 0) / ({successes} + {failures} - {draw_idx}))"

    def prefix_probability(num_successes: int, length: int) -> str:
        """Build SQL for the probability that the first ``length`` draws are ``num_successes`` successes, then failures."""
        outcomes = [(successes, n) for n in range(num_successes)] + [
            (failures, n) for n in range(length - num_successes)
        ]
        return " * ".join(
            draw_probability(count_col, n, i)
            for i, (count_col, n) in enumerate(outcomes)
        )

    if num_draws <= k:
        return F.lit(1.0)
    lower_tail = " + ".join(
        f"{comb(num_draws, count)}D * {prefix_probability(count, num_draws)}"
        for count in range(k + 1)
    )
    # Sum over each draw at which the success count could first exceed k. Horner's form keeps the expression short.
    horner_sum = "0D"
    for draw in range(num_draws, k, -1):
        later_terms = (
            f" + {draw_probability(failures, draw - k - 1, draw)} * ({horner_sum})"
            if draw < num_draws
            else ""
        )
        horner_sum = f"{comb(draw - 1, k)}D{later_terms}"
    upper_tail = f"{prefix_probability(k + 1, k + 1)} * ({horner_sum})"
    return F.expr(f"""
        CASE WHEN {successes} + {failures} <= {num_draws} THEN double({successes} <= {k})
             WHEN {successes} * {num_draws} < ({successes} + {failures}) * {k} THEN 1 - {upper_tail}
             ELSE {lower_tail} END
    """)
