"""Column expressions for simple game rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Side codes stored in team_mode, and their display labels.
ATTACK, DEFENCE = "A", "D"
ATTACK_ROLE = "attacking team"
DEFENCE_ROLE = "defending team"


def round_damage(damage: Column) -> Column:
    """Round damage to an integer using half-even rounding: 12.5 becomes 12 and 25.5 becomes 26."""
    return F.rint(damage).try_cast("bigint")


def kill_flag(is_kill: Column) -> Column:
    """Return 1 for a kill and 0 otherwise, including for null."""
    return F.when(is_kill, 1).otherwise(0)


def team_mode(team_slot: Column, attacker_slot: Column) -> Column:
    """Return the team's side code, defaulting to defence unless it is known to be attacking."""
    return F.when(team_slot == attacker_slot, ATTACK).otherwise(DEFENCE)


def role_name(is_attacker: Column) -> Column:
    """Return the attack label when ``is_attacker`` is true, otherwise the defence label."""
    return F.when(is_attacker, ATTACK_ROLE).otherwise(DEFENCE_ROLE)


def is_attacking() -> Column:
    """Check whether ``team_mode`` is the attacking side. Never returns null."""
    return F.col("team_mode").eqNullSafe(ATTACK)


def team_role() -> Column:
    """Return the display label for ``team_mode``."""
    return role_name(is_attacking())


def net_damage() -> Column:
    return F.col("damage_dealt") - F.col("damage_taken")
