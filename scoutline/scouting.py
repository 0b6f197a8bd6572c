"""Ad hoc scouting queries against the stored stats and region tables.

Filters are pushed down: a league filter prunes partitions and a player filter prunes row groups. To process
requests in batch, see ``operators.requests`` and ``jobs.team_building``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutline.errors import NotEnoughPlayersError, UnknownLeagueError
from scoutline.functions.game import team_role
from scoutline.operators.draws import SHORTLIST_SIZE, resolve_seed
from scoutline.operators.form import (
    FORM_COLUMNS,
    ranking_order,
    aggregate_form,
    aggregate_form_by_scope,
    compute_season_percentiles,
)
from scoutline.operators.requests import (
    REPLACEMENT_CHOICES,
    build_replacement_report,
    replacement_search,
)
from scoutline.operators.roles import assign_roles
from scoutline.schemas import INPUT_SCHEMAS, MEASURES, SEASON_KEY, TEAM_SIZE
from scoutline.sources.catalog import (
    map_stats_table,
    read_regions,
    region_table,
    serving_table,
)
from scoutline.sources.table import literal_dataframe


def with_side_labels(stats: DataFrame) -> DataFrame:
    """Select player stats per game and side, with a readable side label in ``team_role``."""
    return stats.select(
        "year",
        "esports_game_id",
        "player_id",
        *MEASURES,
        team_role().alias("team_role"),
    )


def _apply_filters(df: DataFrame, **filters: str | int | None) -> DataFrame:
    for name, value in filters.items():
        df = df if value is None else df.filter(F.col(name) == value)
    return df


def _player_id_in(player_ids: Sequence[int]) -> Column:
    return F.col("player_id").isin(list(player_ids))


@dataclass(frozen=True)
class Scout:
    """Player lookups, uniform sampling and team selection. Where a league is optional, ``None`` means all leagues."""

    stats: DataFrame
    regions: DataFrame
    map_stats: DataFrame | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        stats_path: str,
        regions_path: str,
        table_format: str = "parquet",
        map_stats_path: str | None = None,
    ) -> "Scout":
        stats = serving_table(spark, stats_path, table_format).read()
        map_stats = (
            map_stats_table(spark, map_stats_path).read() if map_stats_path else None
        )
        return cls(
            stats,
            read_regions(region_table(spark, regions_path, table_format)),
            map_stats,
        )

    def player_stats(
        self,
        player_ids: Sequence[int],
        league: str | None = None,
        year: int | None = None,
    ) -> DataFrame:
        """Return the stored stats for the given players. Unknown players or leagues yield no rows."""
        return with_side_labels(
            _apply_filters(self.stats, league_alias=league, year=year).filter(
                _player_id_in(player_ids)
            )
        )

    def player_map_stats(
        self,
        player_ids: Sequence[int],
        map_name: str | None = None,
        league: str | None = None,
        year: int | None = None,
    ) -> DataFrame:
        """Return the given players' totals per season, map and side, optionally filtered to one map."""
        if self.map_stats is None:
            raise ValueError("This scout was opened without the table of stats per map")
        player_totals = self.map_stats.filter(_player_id_in(player_ids))
        filtered = _apply_filters(
            player_totals, map_name=map_name, league_alias=league, year=year
        )
        return filtered.select(
            *SEASON_KEY,
            "map_name",
            "player_id",
            team_role().alias("team_role"),
            "games",
            *MEASURES,
        )

    def evidence(
        self,
        player_ids: Sequence[int],
        league: str | None = None,
        year: int | None = None,
    ) -> DataFrame:
        """Return the given players' form per season, as percentiles among all players in that season."""
        return compute_season_percentiles(
            _apply_filters(self.stats, league_alias=league, year=year)
        ).filter(_player_id_in(player_ids))

    def replacements(
        self,
        unavailable_id: int,
        teammates: Sequence[int] = (),
        league: str | None = None,
        region: str | None = None,
        choices: int = REPLACEMENT_CHOICES,
    ) -> DataFrame:
        """Return the top replacements who get their kills on the same side as the player, excluding teammates."""
        request = self._vacancy(unavailable_id, teammates, league, region, None)
        form = aggregate_form_by_scope(self._in_league(league)).filter(
            F.col("scope.league_alias").eqNullSafe(league)
        )
        return replacement_search(request, form, self.regions, choices).drop(
            "request_id"
        )

    def briefing(
        self,
        unavailable_id: int,
        teammates: Sequence[int] = (),
        league: str | None = None,
        region: str | None = None,
        year: int | None = None,
        choices: int = REPLACEMENT_CHOICES,
    ) -> DataFrame:
        """Report the latest form of a player and their ``replacements``, and the impact of each substitution."""
        request = self._vacancy(unavailable_id, teammates, league, region, year)
        report = build_replacement_report(
            request, self._in_league(league), self.regions, choices
        )
        return report.drop("request_id").orderBy("choice_rank")

    def players_region(self, player_ids: Sequence[int]) -> DataFrame:
        """Return one row per requested id and region. The region is null for an unknown player."""
        ids = list(player_ids)
        requested = self.stats.sparkSession.range(1).select(
            F.explode(F.lit(ids).cast("array<bigint>")).alias("player_id")
        )
        return requested.join(
            self.regions.filter(F.col("player_id").isin(ids)), "player_id", "left"
        )

    def pool(self, league: str | None = None, region: str | None = None) -> DataFrame:
        """Return the distinct players with stats in a league, optionally filtered by region."""
        players = self._in_league(league).select("player_id").distinct()
        if region is None:
            return players
        return players.join(
            self.regions.filter(F.col("league_region") == region),
            "player_id",
            "left_semi",
        )

    def shortlist(
        self,
        league: str | None = None,
        region: str | None = None,
        size: int = SHORTLIST_SIZE,
        seed: int | None = None,
    ) -> DataFrame:
        """Sample up to ``size`` players uniformly from the pool, regardless of performance."""
        self._check_league(league)
        sample_key = F.xxhash64(F.lit(resolve_seed(seed)).cast("bigint"), "player_id")
        return (
            self.pool(league, region)
            .orderBy(sample_key, "player_id")
            .limit(max(size, 0))
        )

    def random_players(
        self, league: str, count: int, seed: int | None = None
    ) -> DataFrame:
        """Sample exactly ``count`` players from a league, in the same way as ``shortlist``."""
        self._check_league(league)
        available = self.pool(league).count()
        if available < count:
            raise NotEnoughPlayersError(
                f"Asked for {count} players, but {league} has {available}"
            )
        return self.shortlist(league, size=count, seed=seed)

    def pick_team(
        self, player_ids: Sequence[int], league: str | None = None
    ) -> DataFrame:
        """Return the top five of the given players by form, with their ``team_rank``."""
        return self._best_five(player_ids, league).select(
            "team_rank", "player_id", *FORM_COLUMNS
        )

    def compose_team(
        self,
        league: str | None = None,
        region: str | None = None,
        size: int = SHORTLIST_SIZE,
        seed: int | None = None,
    ) -> DataFrame:
        """Sample a shortlist and select its top five. Sampling avoids always selecting the same top players."""
        return self.pick_team(self._drawn_ids(league, region, size, seed), league)

    def staff_team(
        self,
        league: str | None = None,
        region: str | None = None,
        size: int = SHORTLIST_SIZE,
        seed: int | None = None,
    ) -> DataFrame:
        """Select a team as in ``compose_team`` and assign each player a role, with the reasons."""
        team = self._best_five(self._drawn_ids(league, region, size, seed), league)
        return assign_roles(team.withColumn("request_id", F.lit(0))).drop("request_id")

    def _vacancy(
        self,
        unavailable_id: int,
        teammates: Sequence[int],
        league: str | None,
        region: str | None,
        year: int | None,
    ) -> DataFrame:
        request_rows = [
            (0, None, league, region, None, year, list(teammates), unavailable_id)
        ]
        return literal_dataframe(
            self.stats.sparkSession, request_rows, INPUT_SCHEMAS["team_requests"]
        )

    def _drawn_ids(
        self, league: str | None, region: str | None, size: int, seed: int | None
    ) -> list[int]:
        return [
            row.player_id
            for row in self.shortlist(league, region, size, seed).collect()
        ]

    def _best_five(self, player_ids: Sequence[int], league: str | None) -> DataFrame:
        candidate_stats = (
            self._in_league(league).filter(_player_id_in(player_ids)).distinct()
        )
        top_players = (
            aggregate_form(candidate_stats, ["player_id"])
            .orderBy(*ranking_order())
            .limit(TEAM_SIZE)
        )
        player_count = top_players.count()
        if player_count < TEAM_SIZE:
            raise NotEnoughPlayersError(
                f"A team needs {TEAM_SIZE} players, but only {player_count} have stats"
            )
        return top_players.withColumn(
            "team_rank", F.row_number().over(Window.orderBy(*ranking_order()))
        )

    def _in_league(self, league: str | None) -> DataFrame:
        return _apply_filters(self.stats, league_alias=league)

    def _check_league(self, league: str | None) -> None:
        if league is not None and self._in_league(league).isEmpty():
            known_leagues = sorted(
                row.league_alias
                for row in self.stats.select("league_alias").distinct().collect()
            )
            raise UnknownLeagueError(
                f"No stats for league {league!r}; known leagues are {', '.join(known_leagues)}"
            )
