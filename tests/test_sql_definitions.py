"""Check that every query with an SQL definition matches it exactly and never plans a Cartesian product."""

from pathlib import Path

import pytest

from scoutline import plans
from scoutline.jobs.round_reports import write_round_reports
from scoutline.plans.dataset import Dataset
from scoutline.plans.definitions import build_sql_definition
from scoutline.plans.index import QUERIES
from tests.support.compare import assert_matches_sql, data_dir
from tests.support.plans import assert_scalable, get_executed_plan
from tests.support.side_by_side import start_cases

# Queries that write and read back a result, mapped to the SQL definition of that result.
STORED_OUTPUT_QUERIES = {
    "match_etl_events": "accepted_stats",
    "stored_stats": "all_stats",
    "partitioned_stats": "all_stats",
    "written_player_regions": "player_regions",
}
OUTPUTS_WITH_SQL_DEFINITIONS = sorted(
    {path.stem for path in Path(plans.__file__).parent.rglob("*.sql")} & set(QUERIES)
    | set(STORED_OUTPUT_QUERIES)
)


@pytest.fixture(scope="module")
def comparisons(request, spark, cluster, odd_dir, written_plans):
    def compare_with_sql(name, tables):
        session, folder = (
            (cluster, odd_dir) if tables == "odd" else (spark, data_dir(tables))
        )
        with written_plans() as plans:
            result_df = QUERIES[name](session, folder)
        assert_scalable(*plans, get_executed_plan(result_df))
        rows = assert_matches_sql(
            result_df,
            build_sql_definition(STORED_OUTPUT_QUERIES.get(name, name)),
            folder,
        )
        assert (
            rows or tables != "odd"
        ), "the odd tables should give every query something to return"

    yield from start_cases(
        request, "test_query_matches_its_definition", compare_with_sql
    )


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", OUTPUTS_WITH_SQL_DEFINITIONS)
def test_query_matches_its_definition(request, comparisons, name, tables):
    comparisons[request.node.nodeid].result()


def test_reports_written_together_match_their_definitions(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir)
    for name, table in write_round_reports(
        dataset["game_events"], dataset["game_mappings"], str(tmp_path)
    ).items():
        assert assert_matches_sql(table.read(), build_sql_definition(name), odd_dir)
