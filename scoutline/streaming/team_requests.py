"""Process a stream of team requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scoutline.operators.form import FORM_COLUMNS, aggregate_form_by_scope
from scoutline.operators.requests import rank_requested_players, build_team_responses
from scoutline.sources.scratch import materialize
from scoutline.sources.table import Table
from scoutline.streaming.base import StreamJob


class TeamRequestDesk(StreamJob):
    """Appends exactly one response per request. Requests that cannot be fulfilled get a status instead of raising."""

    @property
    def answers(self) -> Table:
        schema = "request_id bigint, status string, candidates bigint, team string"
        return Table(self.spark, f"{self.folder}/answers", schema)

    def run(self, requests: DataFrame, stats: DataFrame) -> StreamingQuery:
        """Serve requests from a snapshot of ``stats``. Player form is computed once, not per batch."""
        player_form = materialize(
            aggregate_form_by_scope(stats).select("scope", "player_id", *FORM_COLUMNS),
            "form",
        )
        leagues = player_form.select("scope.league_alias")

        def write_responses(batch_df: DataFrame, batch_id: int) -> None:
            self.answers.append_once(
                build_team_responses(
                    batch_df, rank_requested_players(batch_df, player_form), leagues
                ),
                "batch",
                batch_id,
            )

        return self._start(requests, write_responses)

    def read(self) -> DataFrame:
        return self.answers.read_or_empty()
