"""PageRank on the kill graph."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.errors import NotConvergedError
from scoutline.functions.aggregates import sum_columns
from scoutline.models.iteration import IterationCheckpointer
from scoutline.operators.skew import skew_join
from scoutline.sources.scratch import materialize

DAMPING = 0.85
STEPS_PER_CYCLE = 8
MIXED_CYCLES = 10
MAX_CYCLES = 60


def compute_duel_pagerank(
    duels: DataFrame, damping: float = DAMPING, tolerance: float = 0.001
) -> DataFrame:
    """Compute each player's kills, deaths and PageRank, normalized to mean 1 and within a relative ``tolerance``.

    ``duels`` holds the ``kills`` per ``causer_id`` and ``victim_id``. Dangling nodes (players with no deaths)
    would redistribute their score uniformly. That only rescales all scores, so the final normalization covers it.

    Plain power iteration converges slowly when leagues are separate. The iterates are therefore combined after
    each cycle to cancel their errors (reduced rank extrapolation), which saves more than half the steps.
    If that does not converge, the algorithm falls back to plain power iteration, which always does.
    """
    duels = materialize(duels, "links")
    endpoints = duels.selectExpr(
        "stack(2, causer_id, kills, 0L, victim_id, 0L, kills) AS (player_id, kills, deaths)"
    )
    players = endpoints.groupBy("player_id").agg(*sum_columns("kills", "deaths"))
    by_victim = duels.withColumnRenamed("victim_id", "player_id")
    transitions = skew_join(
        by_victim, players.select("player_id", "deaths"), ["player_id"]
    ).select(
        "player_id",
        F.col("causer_id").alias("target"),
        (damping * F.col("kills") / F.col("deaths")).alias("share"),
    )
    # Zero-weight self-loops carry each player's previous scores through a step.
    edges = materialize(
        transitions.union(players.selectExpr("player_id", "player_id", "0D")), "edges"
    )

    # If no score changes by more than this in a step, all scores and their mean are within half the tolerance.
    convergence_threshold = (1 - damping) * tolerance / (2 + tolerance)
    checkpointer = IterationCheckpointer("pagerank")
    scores = players.select("player_id", F.lit(1.0).alias("score_0"))
    for cycle in range(MAX_CYCLES):
        for step in range(STEPS_PER_CYCLE):
            scores = _power_iteration_step(scores, edges, step, damping)
        scores = checkpointer.advance(scores)
        max_delta, mean, weights = _compute_cycle_stats(scores)
        last_score = F.col(f"score_{STEPS_PER_CYCLE}")
        if max_delta <= convergence_threshold:
            return players.join(
                scores.select("player_id", (last_score / mean).alias("score")),
                "player_id",
            )
        extrapolated = sum(
            weight * F.col(f"score_{step + 1}") for step, weight in enumerate(weights)
        )
        scores = scores.select(
            "player_id",
            (extrapolated if cycle < MIXED_CYCLES else last_score).alias("score_0"),
        )
    raise NotConvergedError(
        f"PageRank is not within {tolerance} after {MAX_CYCLES * STEPS_PER_CYCLE} steps"
    )


def _power_iteration_step(
    scores: DataFrame, edges: DataFrame, step: int, damping: float
) -> DataFrame:
    """Add the next score column. ``scores`` is referenced once, so the query plan grows linearly over chained steps."""
    previous_scores = [
        F.expr(f"max(score_{i}) FILTER (WHERE player_id = target) AS score_{i}")
        for i in range(step + 1)
    ]
    next_score = F.expr(
        f"{1 - damping!r}D + sum(share * score_{step}) AS score_{step + 1}"
    )
    contributions = skew_join(edges, scores, ["player_id"])
    return (
        contributions.groupBy("target")
        .agg(*previous_scores, next_score)
        .withColumnRenamed("target", "player_id")
    )


def _compute_cycle_stats(scores: DataFrame) -> tuple[float, float, list[float]]:
    """Return the last step's maximum absolute change, its mean score and the residual-minimizing extrapolation weights."""
    deltas = [f"(score_{step + 1} - score_{step})" for step in range(STEPS_PER_CYCLE)]
    pairs = list(combinations_with_replacement(range(STEPS_PER_CYCLE), 2))
    max_delta, mean, *dot_products = scores.selectExpr(
        f"coalesce(max(abs({deltas[-1]})), 0)",
        f"coalesce(avg(score_{STEPS_PER_CYCLE}), 1)",
        *(f"coalesce(sum({deltas[i]} * {deltas[j]}), 0)" for i, j in pairs),
    ).first()
    gram = np.empty((STEPS_PER_CYCLE, STEPS_PER_CYCLE))
    for (i, j), dot_product in zip(pairs, dot_products):
        gram[i, j] = gram[j, i] = dot_product
    regularized_gram = gram / (gram.trace() or 1.0) + 1e-13 * np.eye(STEPS_PER_CYCLE)
    weights = np.linalg.solve(regularized_gram, np.ones(STEPS_PER_CYCLE))
    return max_delta, mean, (weights / weights.sum()).tolist()
