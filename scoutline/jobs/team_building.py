"""Select teams, and report the requests or regions for which no team can be formed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutline.jobs.match_load import load_feed
from scoutline.operators.draws import SHORTLIST_SIZE, sample_shortlists
from scoutline.operators.form import (
    FORM_COLUMNS,
    ranking_order,
    aggregate_form,
    aggregate_form_by_scope,
)
from scoutline.operators.master_data import player_regions
from scoutline.operators.ordering import top_n_per_group
from scoutline.operators.requests import (
    select_top_players,
    compute_requested_player_form,
    rank_candidates,
    rank_requested_players,
    build_team_responses,
    with_team_status,
)
from scoutline.operators.roles import assign_roles
from scoutline.operators.skew import filter_by_keys
from scoutline.schemas import TEAM_SIZE
from scoutline.session import run_together
from scoutline.sources.catalog import read_regions, region_table
from scoutline.sources.filesystem import FileSystem
from scoutline.sources.scratch import materialize
from scoutline.sources.table import Table

_REGION_KEY = ["league_alias", "league_region"]


def unfulfilled_requests_table(spark: SparkSession, reports_dir: str) -> Table:
    """Return the report table of unfulfilled requests, whose status is ``unknown_league`` or ``too_few``."""
    return Table(
        spark,
        f"{reports_dir}/unserved_requests",
        "request_id bigint, status string, candidates bigint",
    )


def undersized_regions_table(spark: SparkSession, reports_dir: str) -> Table:
    """Return the report table of leagues and regions with too few candidates for a team."""
    return Table(
        spark,
        f"{reports_dir}/thin_regions",
        "league_alias string, league_region string, candidates bigint",
    )


def _sample_viable_shortlists(
    requests: DataFrame,
    stats: DataFrame,
    regions: DataFrame,
    shortlist_size: int,
    seed: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the sampled shortlists large enough for a team, and the unfulfilled requests with their status."""
    if shortlist_size < TEAM_SIZE:
        raise ValueError(
            f"A shortlist of {shortlist_size} cannot yield a team of {TEAM_SIZE}"
        )
    pool_sizes, sampled = sample_shortlists(
        requests, stats, regions, shortlist_size, seed
    )
    request_statuses = with_team_status(
        pool_sizes.withColumnRenamed("pool_size", "candidates"), stats
    )
    return sampled.filter(F.col("pool_size") >= TEAM_SIZE), request_statuses.filter(
        "status <> 'ok'"
    )


def _rank_shortlists(shortlists: DataFrame, stats: DataFrame) -> DataFrame:
    return rank_candidates(
        shortlists,
        aggregate_form_by_scope(filter_by_keys(stats, shortlists, "player_id")),
    )


def _build_ranked_shortlists(
    requests: DataFrame,
    stats: DataFrame,
    regions: DataFrame,
    reports_dir: str,
    shortlist_size: int,
    seed: int | None,
) -> DataFrame:
    sampled, unfulfilled = _sample_viable_shortlists(
        requests, stats, regions, shortlist_size, seed
    )
    shortlists, _ = run_together(
        requests.sparkSession,
        lambda: materialize(sampled, "shortlists"),
        lambda: unfulfilled_requests_table(
            requests.sparkSession, reports_dir
        ).overwrite(unfulfilled),
    )
    return _rank_shortlists(shortlists, stats)


def compose_teams(
    requests: DataFrame,
    stats: DataFrame,
    regions: DataFrame,
    reports_dir: str,
    shortlist_size: int = SHORTLIST_SIZE,
    seed: int | None = None,
) -> DataFrame:
    """Sample a shortlist from each request's league and region, rank it and flag the top five as ``selected``."""
    ranked = _build_ranked_shortlists(
        requests, stats, regions, reports_dir, shortlist_size, seed
    )
    is_selected = (F.col("team_rank") <= TEAM_SIZE).alias("selected")
    return ranked.select(
        "request_id", "team_rank", "player_id", *FORM_COLUMNS, is_selected, "pool_size"
    )


def compose_teams_with_roles(
    requests: DataFrame,
    stats: DataFrame,
    regions: DataFrame,
    reports_dir: str,
    shortlist_size: int = SHORTLIST_SIZE,
    seed: int | None = None,
) -> DataFrame:
    """Return the five players ``compose_teams`` selects per request, each with a role and the reason for it."""
    return assign_roles(
        select_top_players(
            _build_ranked_shortlists(
                requests, stats, regions, reports_dir, shortlist_size, seed
            )
        )
    )


def recommend_teams(
    requests: DataFrame,
    stats: DataFrame,
    regions: DataFrame,
    shortlist_size: int = SHORTLIST_SIZE,
    seed: int | None = None,
) -> DataFrame:
    """Return each request's team, as in ``compose_teams_with_roles``, with the ``shortlist`` it was selected from.

    An unfulfilled request gets a single row with ``team_rank`` 0 and the status ``unknown_league`` or ``too_few``.
    """
    sampled, unfulfilled = _sample_viable_shortlists(
        requests, stats, regions, shortlist_size, seed
    )
    shortlists = materialize(sampled, "shortlists")
    player_ids_csv = F.array_join(
        F.sort_array(F.collect_list("player_id")).cast("array<string>"), ","
    )
    shortlist_summaries = shortlists.groupBy("request_id").agg(
        F.max("pool_size").alias("pool_size"), player_ids_csv.alias("shortlist")
    )
    teams = assign_roles(select_top_players(_rank_shortlists(shortlists, stats))).join(
        shortlist_summaries, "request_id"
    )
    role_columns = ["role", "measure", "fit", "team_fit", "reason"]
    fulfilled_responses = teams.selectExpr(
        "request_id",
        "team_rank",
        "'ok' status",
        "pool_size",
        "shortlist",
        "player_id",
        *role_columns,
    )
    unfulfilled_responses = unfulfilled.selectExpr(
        "request_id", "0 AS team_rank", "status", "candidates AS pool_size"
    )
    return fulfilled_responses.unionByName(
        unfulfilled_responses, allowMissingColumns=True
    )


def pick_teams(requests: DataFrame, stats: DataFrame, reports_dir: str) -> DataFrame:
    """Select the top five of the players listed in each request."""
    player_form = compute_requested_player_form(requests, stats)
    ranked = rank_requested_players(requests, player_form).filter(
        F.col("team_rank") <= TEAM_SIZE
    )
    ranked = materialize(
        ranked.select(
            "request_id", "team_rank", "player_id", *FORM_COLUMNS, "candidates"
        ),
        "ranked",
    )
    unfulfilled = build_team_responses(requests, ranked, stats).filter("status <> 'ok'")
    unfulfilled_requests_table(requests.sparkSession, reports_dir).overwrite(
        unfulfilled
    )
    return select_top_players(ranked).drop("candidates")


def pick_regional_teams(
    stats: DataFrame, regions: DataFrame, reports_dir: str
) -> DataFrame:
    """Select the top five players per league and region, aggregating over all rows of ``stats``."""
    candidates = aggregate_form(stats, ["league_alias", "player_id"]).join(
        regions.dropna(), "player_id"
    )
    top_players = top_n_per_group(
        candidates, _REGION_KEY, ranking_order(), TEAM_SIZE, "team_rank"
    )
    candidate_count = (
        F.count("*").over(Window.partitionBy(_REGION_KEY)).alias("candidates")
    )
    ranked = materialize(
        top_players.select(
            *_REGION_KEY, "team_rank", "player_id", *FORM_COLUMNS, candidate_count
        ),
        "ranked",
    )
    undersized_regions = ranked.filter(
        (F.col("candidates") < TEAM_SIZE) & (F.col("team_rank") == 1)
    )
    undersized_regions_table(stats.sparkSession, reports_dir).overwrite(
        undersized_regions
    )
    return select_top_players(ranked).drop("candidates")


def run_regional_teams_pipeline(
    feed: DataFrame,
    mapping_records: DataFrame,
    leagues: DataFrame,
    teams: DataFrame,
    players: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Build the stats and region tables in a new or empty ``output_dir`` and return the regional teams."""
    spark = feed.sparkSession
    regions = region_table(spark, f"{output_dir}/player_regions")
    if FileSystem(spark, output_dir).glob(output_dir, "*"):
        raise FileExistsError(
            f"{output_dir} is not empty; loading into it would repeat games"
        )
    stats, _ = run_together(
        spark,
        lambda: load_feed(
            feed, mapping_records, f"{output_dir}/game_stats", f"{output_dir}/reports"
        ),
        lambda: regions.create(player_regions(leagues, teams, players)),
    )
    return pick_regional_teams(stats, read_regions(regions), f"{output_dir}/reports")
