"""In-game role assignment for a selected team, based only on stats."""

from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutline.schemas import TEAM_SIZE


class Role(NamedTuple):
    name: str
    task: str
    measure: str
    formula: str
    higher_is_better: bool = True


ROLES = [
    Role("duelist", "opens sites", "attack kills per game", "attack_kills / games"),
    Role(
        "sentinel",
        "holds sites",
        "defence kills per game",
        "(players_killed - attack_kills) / games",
    ),
    Role(
        "initiator",
        "softens targets for others",
        "damage per kill",
        "damage_dealt / greatest(players_killed, 1)",
    ),
    Role(
        "controller",
        "stays out of harm's way",
        "damage taken per game",
        "damage_taken / games",
        False,
    ),
    Role(
        "flex",
        "wins trades on either side",
        "net damage per game",
        "net_damage_per_game",
    ),
]


def _get_role_field(field: str) -> Column:
    return F.lit([getattr(role, field) for role in ROLES])[F.col("role_no")]


def _best_assignment() -> Column:
    """Return the permutation of roles over the five ``players`` that maximises total fit."""
    permutations_sql = ", ".join(
        f"array{permutation}" for permutation in permutations(range(TEAM_SIZE))
    )
    total_fit_sql = " + ".join(f"players[{i}].fits[way[{i}]]" for i in range(TEAM_SIZE))
    return F.expr(
        f"array_max(transform(array({permutations_sql}), way -> struct({total_fit_sql} AS fit, way AS role_nos)))"
    )


def assign_roles(teams: DataFrame) -> DataFrame:
    """Assign a distinct role, with an explanation, to each of a request's five ranked players.

    A player's ``fit`` for a role is their z-score within the team on the role's ``measure``, signed so that higher
    is better. ``team_fit`` is the mean fit of the chosen assignment: high when strengths complement each
    other, near 0 when the players are interchangeable or one of them is best at everything.
    """
    team_window = Window.partitionBy("request_id").orderBy("team_rank")
    team_window = team_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = [F.expr(role.formula) for role in ROLES]
    means = [F.avg(value).over(team_window) for value in values]
    fit_scores = [
        F.coalesce(
            F.try_divide(value - mean, F.stddev_pop(value).over(team_window)),
            F.lit(0.0),
        )
        * (1 if role.higher_is_better else -1)
        for role, value, mean in zip(ROLES, values, means)
    ]
    scored = teams.withColumns(
        {
            "values": F.array(*values),
            "means": F.array(*means),
            "fits": F.array(*fit_scores),
        }
    )
    player_struct = F.struct(
        "team_rank", "player_id", "games", "values", "means", "fits"
    )
    lineups = scored.groupBy("request_id").agg(
        F.sort_array(F.collect_list(player_struct)).alias("players")
    )
    assignments = lineups.withColumn("best", _best_assignment()).selectExpr(
        "request_id",
        f"best.fit / {TEAM_SIZE} AS team_fit",
        "best.role_nos",
        "posexplode(players) AS (seat, player)",
    )
    player_roles = assignments.withColumn(
        "role_no", F.expr("role_nos[seat]")
    ).selectExpr(
        "*",
        "player.values[role_no] AS measure",
        "player.means[role_no] AS mean",
        "player.fits[role_no] AS fit",
    )
    reason = F.format_string(
        "%s: %.1f %s against a team mean of %.1f",
        _get_role_field("task"),
        "measure",
        _get_role_field("measure"),
        "mean",
    )
    composition = F.format_string(
        f"All {TEAM_SIZE} roles are covered, and %d players beat the team mean on the measure of their own role",
        F.count_if(F.col("fit") > 0).over(Window.partitionBy("request_id")),
    )
    return player_roles.select(
        "request_id",
        "player.team_rank",
        "player.player_id",
        "player.games",
        _get_role_field("name").alias("role"),
        "measure",
        "fit",
        reason.alias("reason"),
        "team_fit",
        composition.alias("composition"),
    )
