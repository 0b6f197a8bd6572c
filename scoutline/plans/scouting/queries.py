"""Lookups, random sampling and team selection for every request in the requests table."""

from pyspark.sql import DataFrame, SparkSession

from scoutline.jobs import team_building
from scoutline.operators import draws, form, requests, roles
from scoutline.operators.skew import filter_by_keys
from scoutline.plans.dataset import Dataset
from scoutline.scouting import Scout, with_side_labels
from scoutline.sources.catalog import read_regions

# The default seed makes sampling reproducible. Pass another seed to vary it, or None for a random one.
SEED = 5


def player_stats_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up per-game stats for each request's players in the partitioned stats table."""
    data = Dataset(spark, data_dir)
    return requests.lookup_stats(data["team_requests"], data.publish_stats().read())


def scouted_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored stats to players requested for that row's league or for any league, returning each row once."""
    data = Dataset(spark, data_dir)
    lookup_keys, stats = requests.prepare_league_lookups(
        data["team_requests"], data["stored_stats"]
    )
    return with_side_labels(
        filter_by_keys(stats, lookup_keys, "league_alias", "player_id")
    )


def players_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the regions of each request's players in the region table."""
    data = Dataset(spark, data_dir)
    return requests.lookup_regions(
        data["team_requests"], read_regions(data.publish_regions())
    )


def scouted_player_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions of all distinct requested players, with null for players who have none."""
    data = Dataset(spark, data_dir)
    requested_players = (
        data["team_requests"].select(requests.explode_player_ids()).distinct()
    )
    return requested_players.join(data.regions().distinct(), "player_id", "left")


def players_in_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's player pool: the players who have stats in that league."""
    return draws.players_in_league(Dataset(spark, data_dir)["stored_stats"])


def random_players(
    spark: SparkSession, data_dir: str, seed: int | None = SEED
) -> DataFrame:
    """Sample exactly the requested number of players for each request, or return the failure reason."""
    data = Dataset(spark, data_dir)
    return draws.random_players(data["team_requests"], data["stored_stats"], seed)


def candidate_shortlist(
    spark: SparkSession, data_dir: str, seed: int | None = SEED
) -> DataFrame:
    """Sample up to ten players from each request's league and region."""
    data = Dataset(spark, data_dir)
    _, shortlists = draws.sample_shortlists(
        data["team_requests"], data["stored_stats"], data.regions(), seed=seed
    )
    return shortlists.select("request_id", "draw_no", "player_id", "pool_size")


def compose_teams(
    spark: SparkSession, data_dir: str, seed: int | None = SEED
) -> DataFrame:
    """Sample and rank a shortlist for each request, marking the top five players as selected."""
    data = Dataset(spark, data_dir)
    regions = read_regions(data.publish_regions())
    return team_building.compose_teams(
        data["team_requests"],
        data["stored_stats"],
        regions,
        data.output("reports"),
        seed=seed,
    )


def staffed_teams(
    spark: SparkSession, data_dir: str, seed: int | None = SEED
) -> DataFrame:
    """Select the top five players from a random shortlist per request, each with a role and its rationale."""
    data = Dataset(spark, data_dir)
    return team_building.compose_teams_with_roles(
        data["team_requests"],
        data["stored_stats"],
        data.regions(),
        data.output("reports"),
        seed=seed,
    )


def team_recommendations(
    spark: SparkSession, data_dir: str, seed: int | None = SEED
) -> DataFrame:
    """Return each request's shortlist and five selected players with roles and rationale, or the failure reason."""
    data = Dataset(spark, data_dir)
    regions = read_regions(data.publish_regions())
    return team_building.recommend_teams(
        data["team_requests"], data["stored_stats"], regions, seed=seed
    )


def compose_open_team(
    spark: SparkSession, data_dir: str, seed: int | None = SEED
) -> DataFrame:
    """Build one team from a shortlist sampled across all leagues and regions."""
    data = Dataset(spark, data_dir)
    return Scout(data["stored_stats"], data.regions()).compose_team(seed=seed)


def pick_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top five of the players listed in each request."""
    data = Dataset(spark, data_dir)
    return team_building.pick_teams(
        data["team_requests"], data["stored_stats"], data.output("reports")
    )


def _rank_requested_players(data: Dataset) -> DataFrame:
    team_requests = data["team_requests"]
    return requests.rank_requested_players(
        team_requests,
        requests.compute_requested_player_form(team_requests, data["stored_stats"]),
    )


def assign_team_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an in-game role to each of a request's top five players, with the rationale."""
    return roles.assign_roles(
        requests.select_top_players(_rank_requested_players(Dataset(spark, data_dir)))
    )


def captains_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft two teams from each request with at least ten players; the top two are captains and pick in turn."""
    return requests.captains_draft(_rank_requested_players(Dataset(spark, data_dir)))


def replacement_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three replacements for each request's unavailable player."""
    data = Dataset(spark, data_dir)
    return requests.replacement_search(
        data["team_requests"],
        form.aggregate_form_by_scope(data["stored_stats"]),
        data.regions(),
    )


def replacement_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest form of each request's unavailable player with that of the top three replacements."""
    data = Dataset(spark, data_dir)
    regions = read_regions(data.publish_regions())
    return requests.build_replacement_report(
        data["team_requests"], data["stored_stats"], regions
    )


def inclusion_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested player's season form as percentiles among all players in that season."""
    data = Dataset(spark, data_dir)
    return requests.inclusion_evidence(
        data["team_requests"], form.compute_season_percentiles(data["stored_stats"])
    )


def selection_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's exact probability of team selection for shortlist sizes of 5, 10 and 20."""
    return form.compute_selection_probabilities(
        Dataset(spark, data_dir)["stored_stats"]
    )


def raw_to_best_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw events and master data to the top five players per league and region."""
    data = Dataset(spark, data_dir)
    inputs = [
        data[name]
        for name in ["game_events", "game_mappings", "leagues", "teams", "players"]
    ]
    return team_building.run_regional_teams_pipeline(*inputs, data.output("warehouse"))
