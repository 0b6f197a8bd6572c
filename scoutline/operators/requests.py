"""Batch processing of scouting requests.

A request's ``league_alias``, ``league_region`` and ``year`` are filters in which null matches any value. Windows
here are partitioned by request, so their size is bounded by a single request's player list.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutline.functions.game import role_name, team_role
from scoutline.operators.draws import pool_key, explode_region_filters
from scoutline.operators.form import (
    FORM_COLUMNS,
    ranking_order,
    aggregate_form_by_scope,
    league_scope_key,
    compute_season_percentiles,
)
from scoutline.operators.ordering import Ordered, top_n_per_group
from scoutline.operators.skew import filter_by_keys, skew_join
from scoutline.schemas import MEASURES, SEASON_KEY, TEAM_SIZE
from scoutline.session import run_together

REPLACEMENT_CHOICES = 3


def explode_player_ids() -> Column:
    """Explode ``player_ids`` into one row per distinct, non-null id."""
    return F.explode(F.array_distinct(F.array_compact("player_ids"))).alias("player_id")


def _passes(*filter_cols: str) -> str:
    """Build a SQL predicate that matches ``filter_cols`` against the ``wanted`` struct, ignoring null filters."""
    return " AND ".join(
        f"(wanted.{name} IS NULL OR wanted.{name} = {name})" for name in filter_cols
    )


def join_requested_players(
    requests: DataFrame, df: DataFrame, filter_cols: list[str], *extra_keys: str
) -> DataFrame:
    """Join each request's players to ``df`` on ``player_id`` and ``extra_keys``, then filter on ``filter_cols``."""
    requested_players = requests.select(
        "request_id",
        *extra_keys,
        F.struct(*filter_cols).alias("wanted"),
        explode_player_ids(),
    )
    return (
        skew_join(requested_players, df, ["player_id", *extra_keys])
        .filter(_passes(*filter_cols))
        .drop("wanted")
    )


def prepare_league_lookups(
    requests: DataFrame, stats: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the requests exploded by league and player, and the stats filtered to the requested leagues."""
    league_refs = stats.selectExpr("league_alias", "true AS stored").union(
        requests.selectExpr("league_alias", "false")
    )
    leagues = league_refs.groupBy("league_alias").agg(
        F.bool_or("stored").alias("stored"), F.every("stored").alias("idle")
    )
    leagues = dict(
        leagues.filter("stored OR league_alias IS NULL")
        .select("league_alias", "idle")
        .collect()
    )
    has_wildcard = not leagues.pop(None, True)
    requested_leagues = [
        league
        for league, is_unrequested in leagues.items()
        if has_wildcard or not is_unrequested
    ]
    target_leagues = F.when(
        F.isnull("league_alias"), F.lit(requested_leagues)
    ).otherwise(F.array("league_alias"))
    league_requests = requests.withColumn("league_alias", F.explode(target_leagues))
    requested_players = league_requests.select(
        "request_id", "league_alias", explode_player_ids()
    )
    return requested_players, stats.filter(
        F.col("league_alias").isin(requested_leagues)
    )


def lookup_stats(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the stats rows for each request's players in its league, with the side's name as ``team_role``."""
    return skew_join(
        *prepare_league_lookups(requests, stats), ["league_alias", "player_id"]
    ).select(
        "request_id",
        "year",
        "esports_game_id",
        "player_id",
        *MEASURES,
        team_role().alias("team_role"),
    )


def lookup_map_stats(
    requests: DataFrame, map_stats: DataFrame, map_name: str | None = None
) -> DataFrame:
    """Return totals by map and side for each request's players in its league and year, optionally for one map."""
    filtered_stats = (
        map_stats
        if map_name is None
        else map_stats.filter(F.col("map_name") == map_name)
    )
    return join_requested_players(requests, filtered_stats, SEASON_KEY).select(
        "request_id",
        *SEASON_KEY,
        "map_name",
        "player_id",
        team_role().alias("team_role"),
        "games",
        *MEASURES,
    )


def lookup_requested_map_stats(requests: DataFrame, map_stats: DataFrame) -> DataFrame:
    """Like ``lookup_map_stats``, but use each request's own ``map_name``. A null map name matches nothing."""
    return join_requested_players(requests, map_stats, SEASON_KEY, "map_name").select(
        "request_id",
        "map_name",
        *SEASON_KEY,
        "player_id",
        team_role().alias("team_role"),
        "games",
        *MEASURES,
    )


def lookup_regions(requests: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the regions for each element of ``player_ids``; an unknown player gets one row with a null region."""
    requested_players = requests.select(
        "request_id", F.posexplode("player_ids").alias("list_pos", "player_id")
    )
    joined = skew_join(requested_players, regions, ["player_id"], "left")
    return joined.select("request_id", "list_pos", "player_id", "league_region")


def inclusion_evidence(requests: DataFrame, percentiles: DataFrame) -> DataFrame:
    """Return the ``compute_season_percentiles`` rows for each request's players in its league and year."""
    return join_requested_players(requests, percentiles, SEASON_KEY).select(
        "request_id",
        *SEASON_KEY,
        "player_id",
        *FORM_COLUMNS,
        "kills_percentile",
        "net_percentile",
    )


def compute_requested_player_form(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """Run ``aggregate_form_by_scope`` for the requested players only."""
    return aggregate_form_by_scope(
        filter_by_keys(stats, requests.select(explode_player_ids()), "player_id")
    )


def rank_candidates(candidates: DataFrame, form: DataFrame) -> DataFrame:
    """Join candidates to their form and add a ``team_rank`` and ``candidates`` count per request.

    ``form`` is the output of ``aggregate_form_by_scope``. Players without stats in the request's league are dropped.
    """
    request_window = Window.partitionBy("request_id")
    rank_exprs = {
        "team_rank": F.row_number().over(request_window.orderBy(*ranking_order())),
        "candidates": F.count("*").over(request_window),
    }
    return skew_join(
        candidates.select("*", league_scope_key()), form, ["scope", "player_id"]
    ).withColumns(rank_exprs)


def rank_requested_players(requests: DataFrame, form: DataFrame) -> DataFrame:
    return rank_candidates(
        requests.select("request_id", "league_alias", explode_player_ids()), form
    )


def select_top_players(ranked: DataFrame, n: int = TEAM_SIZE) -> DataFrame:
    """Return the top ``n`` players per request, dropping requests with fewer than ``n`` candidates."""
    return ranked.filter((F.col("candidates") >= n) & (F.col("team_rank") <= n))


def with_team_status(requests: DataFrame, leagues: DataFrame) -> DataFrame:
    """Add a status to requests that have a ``candidates`` count: ``unknown_league``, ``too_few`` or ``ok``."""
    known_leagues = leagues.select(
        "league_alias", F.lit(True).alias("known")
    ).distinct()
    status = (
        F.when(F.isnotnull("league_alias") & F.isnull("known"), "unknown_league")
        .when(F.col("candidates") < TEAM_SIZE, "too_few")
        .otherwise("ok")
    )
    return (
        skew_join(requests, known_leagues, ["league_alias"], "left")
        .withColumn("status", status)
        .drop("known")
    )


def build_team_responses(
    requests: DataFrame, ranked: DataFrame, leagues: DataFrame
) -> DataFrame:
    """Return exactly one row per request with its status, candidate count and, if ok, comma-separated ``team``."""
    ranked_ids = F.sort_array(F.collect_list(F.struct("team_rank", "player_id")))[
        "player_id"
    ]
    teams = ranked.filter(F.col("team_rank") <= TEAM_SIZE).groupBy(
        "request_id", "candidates"
    )
    teams = teams.agg(F.array_join(ranked_ids.cast("array<string>"), ",").alias("team"))
    request_teams = (
        requests.select("request_id", "league_alias")
        .join(teams, "request_id", "left")
        .fillna({"candidates": 0})
    )
    return with_team_status(request_teams, leagues).selectExpr(
        "request_id",
        "status",
        "candidates",
        "CASE WHEN status = 'ok' THEN team END AS team",
    )


def captains_draft(ranked: DataFrame) -> DataFrame:
    """Draft two teams per request. The top two players are captains and take turns picking the best remaining player."""
    return select_top_players(ranked, 2 * TEAM_SIZE).selectExpr(
        "request_id",
        "team_rank AS pick_no",
        "2 - team_rank % 2 AS team_no",
        "team_rank <= 2 AS is_captain",
        "player_id",
        *FORM_COLUMNS,
    )


def replacement_search(
    requests: DataFrame,
    form: DataFrame,
    regions: DataFrame,
    max_choices: int = REPLACEMENT_CHOICES,
) -> DataFrame:
    """Return the top replacements for each ``unavailable_id`` among players who get most kills on the same side.

    Each pool is ranked once per role. A request excludes only the players it lists, so the lookup is limited
    to the top ``max_choices`` ranks plus one rank per excluded player.
    """
    role = role_name(2 * F.col("attack_kills") > F.col("players_killed")).alias(
        "team_role"
    )
    players = explode_region_filters(
        form.select("scope.league_alias", "player_id", role, *FORM_COLUMNS), regions
    )
    members = players.select(pool_key(), "team_role", "player_id", *FORM_COLUMNS)
    pools = Ordered.by_range(members, ["pool", "team_role"], ranking_order())

    roles = pools.rows.filter("pool.league_region IS NULL").select(
        league_scope_key("pool.league_alias"),
        F.col("player_id").alias("unavailable_id"),
        "team_role",
    )
    excluded_ids = F.array_union(
        F.array_compact(F.coalesce("player_ids", F.array())), F.array("unavailable_id")
    )
    keyed_requests = requests.select(
        "request_id",
        "unavailable_id",
        league_scope_key(),
        pool_key(),
        excluded_ids.alias("named"),
    )
    lookup_ranks = skew_join(keyed_requests, roles, ["scope", "unavailable_id"]).select(
        "request_id",
        "pool",
        "team_role",
        F.explode(
            F.sequence(F.lit(1), (F.size("named") + max_choices).cast("bigint"))
        ).alias("place"),
    )
    candidates = skew_join(
        lookup_ranks,
        pools.with_row_number("place").rows,
        ["pool", "team_role", "place"],
    )
    excluded_players = keyed_requests.filter("unavailable_id IS NOT NULL").selectExpr(
        "request_id", "explode(named) AS player_id"
    )
    eligible = candidates.join(
        excluded_players, ["request_id", "player_id"], "left_anti"
    )
    return top_n_per_group(
        eligible, ["request_id"], ["place"], max_choices, "choice_rank"
    ).select("request_id", "choice_rank", "player_id", "team_role", *FORM_COLUMNS)


def build_replacement_report(
    requests: DataFrame,
    stats: DataFrame,
    regions: DataFrame,
    max_choices: int = REPLACEMENT_CHOICES,
) -> DataFrame:
    """Compare the latest form of each ``unavailable_id``, at ``choice_rank`` 0, with that of their replacements.

    Form comes from the player's latest season matching the request's league and year; ties between leagues are broken
    by most games. It is null if no season matches. ``kills_change`` and ``net_change`` are the per-game gains
    from the replacement. A request's ``status`` is ``unknown_player``, ``no_candidate`` or ``ok``.
    """
    valid_requests = requests.filter("unavailable_id IS NOT NULL")
    replacements, percentiles = run_together(
        requests.sparkSession,
        lambda: replacement_search(
            valid_requests, aggregate_form_by_scope(stats), regions, max_choices
        ),
        lambda: compute_season_percentiles(stats),
    )
    unavailable = valid_requests.selectExpr(
        "request_id", "0 AS choice_rank", "unavailable_id AS player_id"
    )
    filters = valid_requests.select("request_id", F.struct(*SEASON_KEY).alias("wanted"))
    players = unavailable.union(replacements.select(unavailable.columns)).join(
        filters, "request_id"
    )

    form_fields = ", ".join(
        [*SEASON_KEY, *FORM_COLUMNS, "kills_percentile", "net_percentile"]
    )
    latest_form_sql = (
        f"min_by(struct({form_fields}), struct(-bigint(year), -games, league_alias))"
    )
    seasons = skew_join(players, percentiles, ["player_id"], "left")
    latest_form = (
        seasons.repartition("request_id")
        .groupBy(unavailable.columns)
        .agg(
            F.expr(f"{latest_form_sql} FILTER (WHERE {_passes(*SEASON_KEY)}) AS form"),
            F.expr(
                f"count(games) FILTER (WHERE {_passes('league_alias')}) > 0 AS known"
            ),
        )
    )
    request_window = Window.partitionBy("request_id")
    status = (
        F.when(~F.min_by("known", "choice_rank").over(request_window), "unknown_player")
        .when(F.max("choice_rank").over(request_window) == 0, "no_candidate")
        .otherwise("ok")
    )
    comparison = latest_form.withColumns(
        {
            "status": status,
            "missed": F.min_by("form", "choice_rank").over(request_window),
        }
    )
    return comparison.selectExpr(
        "request_id",
        "choice_rank",
        "status",
        "player_id",
        "form.*",
        "form.kills_per_game - missed.kills_per_game AS kills_change",
        "form.net_damage_per_game - missed.net_damage_per_game AS net_change",
    )
