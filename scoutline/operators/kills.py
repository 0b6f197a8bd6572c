"""Round-level kill metrics: opening duels, trades, assists and friendly fire.

All operators take the output of ``accepted_rounds``. A round's roster and duels are nested in a single row,
so no joins are needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.functions.aggregates import try_sum_columns, sum_columns
from scoutline.functions.game import ATTACK, DEFENCE
from scoutline.schemas import LOG_KEY, ROUND_KEY, SEASON_KEY

TRADE_WINDOW_MS = 3_000


def team_on_side_sql(side: str) -> str:
    """Return SQL for the team playing ``side`` in a round; the lowest id if the roster lists several."""
    return f"array_min(filter(roster, seat -> seat.team_mode = '{side}').team_id)"


def player_side_sql(player: str) -> str:
    """Return SQL for a player's side: attack if listed on both sides, null if on neither. Requires ``with_sides``."""
    return f"""CASE WHEN array_contains(attackers, {player}) THEN '{ATTACK}'
                    WHEN array_contains(players, {player}) THEN '{DEFENCE}' END"""


def with_sides(rounds: DataFrame) -> DataFrame:
    """Add each round's distinct ``players``, its ``attackers`` and ``fights`` (duels with both players' sides)."""
    with_players = rounds.selectExpr(
        "*",
        "array_distinct(roster.player_id) AS players",
        f"filter(roster, seat -> seat.team_mode = '{ATTACK}').player_id AS attackers",
    )
    fights = f"""
        transform(duels, duel -> struct(
            duel.causer_id, duel.victim_id, duel.hits, duel.damage, duel.kills,
            duel.first_pos, duel.first_kill_pos, duel.first_kill_time,
            {player_side_sql("duel.causer_id")} AS causer_side,
            {player_side_sql("duel.victim_id")} AS victim_side))
    """
    return with_players.withColumn("fights", F.expr(fights))


def with_kills(rounds: DataFrame) -> DataFrame:
    """Add ``kills``, keeping only the first enemy kill per victim to deduplicate resent events."""
    enemy_kills = """
        sort_array(transform(
            filter(fights, fight -> fight.kills > 0 AND fight.causer_side <> fight.victim_side),
            fight -> struct(
                fight.first_kill_pos AS event_pos, fight.causer_id AS killer_id, fight.victim_id,
                fight.causer_side AS killer_side, unix_millis(fight.first_kill_time) AS millis)))
    """
    first_deaths = "filter(kills, (kill, i) -> array_position(kills.victim_id, kill.victim_id) = i + 1)"
    return (
        with_sides(rounds)
        .withColumn("kills", F.expr(enemy_kills))
        .withColumn("kills", F.expr(first_deaths))
    )


# The killer's teammates who hit the victim before the kill, each counted once per kill.
ASSISTS_SQL = """
    flatten(transform(kills, kill -> array_distinct(filter(fights, fight ->
        fight.victim_id = kill.victim_id AND fight.causer_id <> kill.killer_id
        AND fight.causer_side = kill.killer_side AND fight.first_pos < kill.event_pos).causer_id)))
"""


def trade_kills_sql(window_ms: int = TRADE_WINDOW_MS) -> str:
    """Return SQL for kills whose killer was killed within ``window_ms``. Requires rounds aggregated with kill times."""
    return f"""
        flatten(transform(kills, kill -> transform(
            filter(kills, revenge -> revenge.victim_id = kill.killer_id AND revenge.event_pos > kill.event_pos
                AND revenge.millis - kill.millis >= 0 AND revenge.millis - kill.millis <= {window_ms:d}),
            revenge -> struct(
                kill.event_pos, kill.killer_id, kill.victim_id,
                revenge.killer_id AS avenger_id, revenge.millis - kill.millis AS delay_ms))))
    """


def with_opening_kill(rounds: DataFrame) -> DataFrame:
    """Add the fields of each round's first enemy kill, dropping rounds without one."""
    return with_kills(rounds).selectExpr("*", "inline(slice(kills, 1, 1))")


def opening_duels(rounds: DataFrame) -> DataFrame:
    """Return each round's first enemy kill and whether the killer's team won the round (``converted``)."""
    killer_team = f"IF(killer_side = '{ATTACK}', {team_on_side_sql(ATTACK)}, {team_on_side_sql(DEFENCE)})"
    return with_opening_kill(rounds).selectExpr(
        *ROUND_KEY,
        "event_pos",
        "killer_id",
        "victim_id",
        "killer_side",
        f"winning_team_id = {killer_team} AS converted",
    )


def trade_kills(rounds: DataFrame, window_ms: int = TRADE_WINDOW_MS) -> DataFrame:
    """Return every kill that was traded within ``window_ms``, with ``avenger_id`` and ``delay_ms``."""
    traded = with_kills(rounds).selectExpr(
        *ROUND_KEY, f"inline({trade_kills_sql(window_ms)})"
    )
    return traded.select(
        *LOG_KEY,
        "event_pos",
        "round_num",
        "killer_id",
        "victim_id",
        "avenger_id",
        "delay_ms",
    )


def count_credits(
    rounds: DataFrame, keys: list[str], metrics: dict[str, str]
) -> DataFrame:
    """Count each player's occurrences per key and metric. ``metrics`` maps output names to SQL arrays of player ids."""
    map_args = ", ".join(f"'{name}', {players}" for name, players in metrics.items())
    metric_arrays = rounds.selectExpr(
        *keys, f"explode(map({map_args})) AS (credit, player_ids)"
    )
    exploded = metric_arrays.select(
        *keys, "credit", F.explode("player_ids").alias("player_id")
    )
    return exploded.groupBy(*keys, "player_id").agg(
        *(F.expr(f"count_if(credit = '{name}') AS {name}") for name in metrics)
    )


def kills_deaths_assists(rounds: DataFrame) -> DataFrame:
    """Count rounds played, kills, deaths and assists per season and player."""
    metrics = {
        "rounds": "players",
        "kills": "kills.killer_id",
        "deaths": "kills.victim_id",
        "assists": ASSISTS_SQL,
    }
    return count_credits(with_kills(rounds), SEASON_KEY, metrics)


def friendly_fire(rounds: DataFrame) -> DataFrame:
    """Aggregate each player's hits by ``target``: uncounted, self, unknown, teammate or enemy."""
    target = (
        F.when(F.isnull("causer_side"), "uncounted")
        .when(F.col("causer_id") == F.col("victim_id"), "self")
        .when(F.isnull("victim_side"), "unknown")
        .when(F.col("causer_side") == F.col("victim_side"), "teammate")
        .otherwise("enemy")
    )
    fights = (
        with_sides(rounds)
        .select("league_alias", F.inline_outer("fights"))
        .filter(F.isnotnull("hits"))
    )
    return fights.groupBy(
        "league_alias", F.col("causer_id").alias("player_id"), target.alias("target")
    ).agg(*try_sum_columns("hits", "damage", "kills"))


def count_kill_pairs(rounds: DataFrame) -> DataFrame:
    """Count kills per victim and killer, including team kills and resent events but not self-kills."""
    duels = rounds.select(F.inline("duels")).filter(
        "kills > 0 AND causer_id <> victim_id"
    )
    return duels.groupBy("victim_id", "causer_id").agg(*sum_columns("kills"))
