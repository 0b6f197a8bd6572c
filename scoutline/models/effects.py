"""L2-regularized regression with one coefficient (effect) per team or player.

The prediction for an observation is the signed sum of its entities' effects. The L2 penalty makes the
objective strongly convex, so the gradient norm bounds the distance to the unique minimum.

The effects stay in a DataFrame regardless of data size. Each iteration takes one pass over the observations and one
write, and minimizes a quadratic upper bound over the span of a new search direction and the previous update. For
squared loss this is the preconditioned conjugate gradient method; for logistic loss it cannot overshoot.

Entities that usually co-occur, such as teammates, are nearly collinear, and conditioning worsens as the data grows.
They are grouped into blocks whose Hessian bounds are inverted exactly (block-Jacobi preconditioning), so the iteration
count barely grows with the data. Each block is stored as one row of arrays, so an iteration shuffles one row per
observation and block rather than one per term.
"""

from dataclasses import dataclass
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutline.errors import NotConvergedError
from scoutline.models.iteration import IterationCheckpointer
from scoutline.operators.ordering import Ordered
from scoutline.operators.skew import hint_shuffle_join
from scoutline.sources.scratch import materialize

MAX_STEPS = 2_000
BLOCK_SIZE = 12

# "move" is the previous update. "bent_*" columns are Hessian-vector products, using the Hessian's upper bound.
_STATE_COLUMNS = ["effect", "direction", "move", "bent_move"]
_DOT_PRODUCTS = [
    *(("gradient", "gradient"), ("gradient", "direction"), ("gradient", "move")),
    *(
        ("direction", "bent_direction"),
        ("direction", "bent_move"),
        ("move", "bent_move"),
    ),
]


@dataclass(frozen=True)
class Loss:
    """A loss function.

    ``slope`` is a SQL expression for its derivative with respect to ``prediction``, and ``curvature`` is an
    upper bound on its second derivative.
    """

    slope: str
    curvature: float


SQUARED_LOSS = Loss("prediction - label", 1.0)
LOGISTIC_LOSS = Loss("1 / (1 + exp(-prediction)) - label", 0.25)


def fit_effects(
    terms: DataFrame,
    loss: Loss,
    penalty: float,
    tolerance: float,
    group: str = "entity",
) -> DataFrame:
    """Minimize the weighted loss plus ``penalty / 2`` times the sum of squared effects.

    ``terms`` has one row per ``observation`` and ``entity``, with the entity's ``sign`` (-1, 0 or 1) and the
    observation's ``label`` and ``weight``; it is scanned twice. The ``group`` column identifies entities that tend to
    co-occur and only affects convergence speed. Every returned ``effect`` is within ``tolerance`` of its optimal value.
    """
    blocks = materialize(_blocks(terms, group), "blocks")
    width = blocks.agg(F.max(F.size("entities"))).first()[0] or 1
    design = materialize(_build_design_blocks(terms, blocks, width), "links")
    checkpointer = IterationCheckpointer("effects")
    state = _invert_block_hessians(design, loss, penalty).withColumns(
        dict.fromkeys(_STATE_COLUMNS, F.array_repeat(F.lit(0.0), width))
    )
    for _ in range(MAX_STEPS):
        state = checkpointer.advance(
            _with_derivatives(state, design, loss, penalty, width)
        )
        grad_norm_sq, *dot_products = state.selectExpr(
            *(
                f"nvl(sum({_dot_product_sql(*pair, width)}), 0)"
                for pair in _DOT_PRODUCTS
            )
        ).first()
        if sqrt(grad_norm_sq) / penalty <= tolerance:
            members = blocks.join(hint_shuffle_join(state), "block").select(
                "effect", F.posexplode("entities")
            )
            return members.selectExpr("col AS entity", "effect[pos] AS effect")
        # An array literal keeps the two step sizes out of the generated code, so every iteration reuses that code.
        updated = state.withColumn(
            "mix", F.lit(_solve_step_sizes(*dot_products))
        ).selectExpr(
            "block",
            "inverse",
            _vector_sql(
                "effect[i] + mix[0] * direction[i] + mix[1] * move[i]", "effect"
            ),
            _vector_sql(
                "gradient[i] + mix[0] * bent_direction[i] + mix[1] * bent_move[i]",
                "gradient",
            ),
            _vector_sql("mix[0] * direction[i] + mix[1] * move[i]", "move"),
            _vector_sql(
                "mix[0] * bent_direction[i] + mix[1] * bent_move[i]", "bent_move"
            ),
        )
        direction = F.expr(
            f"transform(inverse, line -> -({_dot_product_sql('line', 'gradient', width)}))"
        )
        state = updated.withColumn("direction", direction).drop("gradient")
    raise NotConvergedError(
        f"The effects are not within {tolerance} after {MAX_STEPS} steps"
    )


def _dot_product_sql(left: str, right: str, width: int) -> str:
    return " + ".join(f"{left}[{pos}] * {right}[{pos}]" for pos in range(width))


def _vector_sql(element_sql: str, alias: str) -> str:
    """Build SQL for an array that evaluates ``element_sql`` at each index ``i`` of a block."""
    return f"transform(effect, (unused, i) -> {element_sql}) AS {alias}"


def _blocks(terms: DataFrame, group: str) -> DataFrame:
    """Return the ``entities`` in each ``block``.

    Each entity is assigned to its most frequent group, and each group is split into blocks by descending frequency.
    """
    group_counts = (
        terms.dropna(subset="entity")
        .groupBy("entity", F.struct(group).alias("home"))
        .count()
    )
    primary_groups = (
        group_counts.groupBy("entity")
        .agg(F.max(F.struct("count", "home")).alias("best"))
        .select("entity", "best.*")
    )
    ranked = (
        Ordered.by_range(primary_groups, ["home"], [F.desc("count"), "entity"])
        .with_row_number("rank")
        .rows
    )
    block_index = F.expr(f"(rank - 1) DIV {BLOCK_SIZE}")
    blocks = ranked.groupBy("home", block_index).agg(
        F.collect_list("entity").alias("entities")
    )
    return blocks.select(F.monotonically_increasing_id().alias("block"), "entities")


def _build_design_blocks(terms: DataFrame, blocks: DataFrame, width: int) -> DataFrame:
    """Build the design matrix as one dense ``signs`` array per numeric ``observation`` id and ``block`` it involves."""
    positions = blocks.select(
        "block", F.posexplode("entities").alias("place", "entity")
    )
    signs = F.array(
        *(
            F.sum(F.when(F.col("place") == pos, F.col("sign")).otherwise(0))
            for pos in range(width)
        )
    )
    observation_cols = ["observation", "label", "weight"]
    indexed_terms = terms.join(hint_shuffle_join(positions), "entity").repartition(
        "observation"
    )
    design = indexed_terms.groupBy(*observation_cols, "block").agg(
        signs.cast("array<tinyint>").alias("signs")
    )
    observations = design.groupBy(observation_cols).agg(
        F.collect_list(F.struct("block", "signs")).alias("links")
    )
    return observations.withColumn(
        "observation", F.monotonically_increasing_id()
    ).select(*observation_cols, F.inline("links"))


def _invert_block_hessians(design: DataFrame, loss: Loss, penalty: float) -> DataFrame:
    """Compute the ``inverse`` of each diagonal block of the Hessian's upper bound."""

    @F.pandas_udf("array<array<double>>")
    def invert_hessians(block_signs: pd.Series, block_weights: pd.Series) -> pd.Series:
        hessians = (
            signs.T * weights @ signs
            for signs, weights in zip(map(np.stack, block_signs), block_weights)
        )
        return pd.Series(
            [
                np.linalg.inv(hessian + penalty * np.eye(len(hessian))).tolist()
                for hessian in hessians
            ],
            dtype=object,
        )

    sign_patterns = design.groupBy("block", "signs").agg(
        (loss.curvature * F.sum("weight")).alias("weight")
    )
    blocks = sign_patterns.groupBy("block").agg(
        F.collect_list(F.struct("signs", "weight")).alias("patterns")
    )
    return blocks.select(
        "block", invert_hessians("patterns.signs", "patterns.weight").alias("inverse")
    )


def _with_derivatives(
    state: DataFrame, design: DataFrame, loss: Loss, penalty: float, width: int
) -> DataFrame:
    """Add each block's ``gradient`` and the Hessian-vector product for its search direction (``bent_direction``)."""
    contributions = design.join(hint_shuffle_join(state), "block").selectExpr(
        *design.columns,
        *(
            f"{_dot_product_sql('signs', name, width)} AS {name}"
            for name in ("effect", "direction")
        ),
    )
    window = Window.partitionBy("observation")
    totals = contributions.withColumns(
        {
            "prediction": F.sum("effect").over(window),
            "change": F.sum("direction").over(window),
        }
    )
    factors = {
        "slopes": f"weight * ({loss.slope})",
        "bends": f"weight * {loss.curvature}D * change",
    }
    loss_derivatives = totals.groupBy("block").agg(
        *(
            F.expr(
                f"array({', '.join(f'sum(signs[{pos}] * ({factor}))' for pos in range(width))}) AS {name}"
            )
            for name, factor in factors.items()
        )
    )
    return loss_derivatives.join(hint_shuffle_join(state), "block").selectExpr(
        *state.columns,
        _vector_sql(f"slopes[i] + {penalty}D * effect[i]", "gradient"),
        _vector_sql(f"bends[i] + {penalty}D * direction[i]", "bent_direction"),
    )


def _solve_step_sizes(
    direction_slope: float,
    update_slope: float,
    direction_curvature: float,
    cross_curvature: float,
    update_curvature: float,
) -> list[float]:
    """Solve for the step sizes along the search direction and previous update that minimize the quadratic bound."""
    scales = np.sqrt([direction_curvature or 1.0, update_curvature or 1.0])
    scaled_hessian = np.array(
        [[direction_curvature, cross_curvature], [cross_curvature, update_curvature]]
    ) / np.outer(scales, scales)
    return (
        np.linalg.lstsq(
            scaled_hessian, -np.array([direction_slope, update_slope]) / scales, 1e-10
        )[0]
        / scales
    ).tolist()
