"""Command-line interface: ``python -m scoutline COMMAND``. Paths can be any URI that Spark can access."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoutline.errors import ScoutlineError
from scoutline.jobs import (
    economy_load,
    maintenance,
    master_load,
    raw_sync,
    team_building,
)
from scoutline.jobs.match_load import CheckedLogs, unpack_log_files
from scoutline.jobs.player_history import PlayerHistory
from scoutline.jobs.round_reports import write_round_reports
from scoutline.jobs.warehouse import Warehouse
from scoutline.operators.draws import SHORTLIST_SIZE
from scoutline.operators.mappings import get_first_valid_mappings
from scoutline.operators.outcomes import player_map_stats
from scoutline.operators.quality import accepted_stats
from scoutline.plans.dataset import Dataset
from scoutline.plans.index import QUERIES
from scoutline.scouting import Scout
from scoutline.session import session_builder
from scoutline.sources.catalog import map_stats_table, serving_table, stats_table
from scoutline.sources.inputs import input_path, read_input
from scoutline.sources.raw_zone import RawZone
from scoutline.streaming.base import read_input_stream
from scoutline.streaming.feed import EventClassifier, FeedMonitor
from scoutline.streaming.ingest import LogIngest
from scoutline.streaming.late_mappings import LateMappings
from scoutline.streaming.player_totals import PlayerTotals
from scoutline.streaming.round_sides import RoundSides
from scoutline.streaming.scoreboard import LiveScoreboard
from scoutline.streaming.team_requests import TeamRequestDesk

# Stream name -> (job class, streaming input tables, optional static lookup table).
STREAMS = {
    "classify-events": (EventClassifier, ["game_events"], None),
    "feed-windows": (FeedMonitor, ["game_events"], None),
    "live-scoreboard": (LiveScoreboard, ["game_events"], "game_mappings"),
    "round-sides": (RoundSides, ["game_events"], "game_mappings"),
    "late-mappings": (LateMappings, ["game_files", "game_mappings"], None),
    "player-totals": (PlayerTotals, ["stored_stats"], None),
    "team-requests": (TeamRequestDesk, ["team_requests"], "stored_stats"),
}

ARGUMENTS = {
    "source": {"help": "root of the upstream tree"},
    "raw_root": {"help": "root of the raw zone"},
    "data_dir": {"help": "folder of input tables"},
    "folder": {"help": "folder that holds this job's tables"},
    "stats": {"help": "path of the stats table"},
    "serving": {"help": "path of the compacted stats table"},
    "regions": {"help": "path of the region table"},
    "quarantine": {"help": "path of the table of torn games"},
    "reports": {"help": "folder for the reports of this run"},
    "league": {"help": "league folder name"},
    "count": {"type": int, "help": "number of players"},
    "map_stats": {"help": "path of the table of stats per map"},
    "economy": {"help": "path of the table of spending and ability use"},
    "player_id": {"type": int},
    "player_ids": {"type": int, "nargs": "+"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": list(STREAMS)},
    "--leagues": {"nargs": "+", "help": "league folder names (default: all)"},
    "--years": {"nargs": "+", "type": int, "help": "year folders (default: all)"},
    "--league": {"help": "league folder name (default: all)"},
    "--region": {"help": "only players of this region"},
    "--map": {"help": "only this map"},
    "--teammates": {
        "nargs": "+",
        "type": int,
        "default": [],
        "help": "players who are in the team already",
    },
    "--year": {"type": int},
    "--size": {"type": int, "default": SHORTLIST_SIZE, "help": "size of the shortlist"},
    "--seed": {"type": int, "help": "repeat a draw (default: a fresh one)"},
    "--mode": {
        "choices": ["append", "resume", "upsert"],
        "default": "resume",
        "help": "add all games, add only those not stored yet (default), or replace the stored ones",
    },
    "--verify": {
        "action": "store_true",
        "help": "also read the files that are present, to report their digests",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a malformed log or an unmapped slot",
    },
    "--format": {
        "default": "parquet",
        "help": "table format: parquet (default), orc or delta",
    },
    "--interval": {
        "help": "keep running, with a batch every e.g. '1 minute' (default: catch up and stop)"
    },
}


def sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy and unpack the master files and the mapped logs into the raw zone."""
    master_files_df = raw_sync.sync_master_files(
        spark, args.source, args.raw_root, args.leagues
    )
    game_files_df = raw_sync.sync_game_files(
        spark, args.source, args.raw_root, args.leagues, args.years, args.verify
    )
    return game_files_df.unionByName(master_files_df, allowMissingColumns=True)


def _store(
    spark: SparkSession, validate_logs: Callable[..., CheckedLogs], args: Namespace
) -> DataFrame:
    table = stats_table(spark, args.stats, args.format)
    checked_logs = validate_logs(
        stored=maintenance.get_stored_games(table) if args.mode == "resume" else None
    )
    writers = {
        "append": lambda logs_df: table.append(accepted_stats(logs_df)),
        "resume": lambda logs_df: maintenance.resume_load(table, logs_df),
        "upsert": lambda logs_df: maintenance.upsert_games(
            table, accepted_stats(logs_df)
        ),
    }
    checked_logs.store(writers[args.mode], args.reports, args.strict)
    return checked_logs.statuses().groupBy("status").count()


def load_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Aggregate the raw zone's log files into the stats table."""
    raw_zone = RawZone(spark, args.raw_root, args.leagues, args.years)
    return _store(spark, partial(CheckedLogs.from_files, raw_zone), args)


def load_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Aggregate the event table's logs into the stats table."""
    events_df, mappings_df = (
        read_input(spark, args.data_dir, name)
        for name in ["game_events", "game_mappings"]
    )
    return _store(
        spark,
        partial(
            CheckedLogs.from_feed, events_df, mappings_df, args.leagues, args.years
        ),
        args,
    )


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch new upstream data, aggregate it and publish the warehouse's serving table."""
    warehouse = Warehouse(spark, args.folder, args.format)
    warehouse.refresh(args.source, args.leagues, args.years)
    serving = warehouse.serving()
    print(f"Refresh {warehouse.last_refresh()} serves {serving.path}")
    return serving.read()


def load_economy(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the economy table (spending and ability use) from the event table."""
    events_df, mappings_df = (
        read_input(spark, args.data_dir, name)
        for name in ["game_events", "game_mappings"]
    )
    return economy_load.load_economy(
        events_df, mappings_df, args.economy, args.reports, args.format
    )


def unpack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flatten the raw zone's log files into one row per event, filtering out noise."""
    return unpack_log_files(
        RawZone(spark, args.raw_root, args.leagues, args.years), args.reports
    )


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Aggregate the log files that have arrived since the last run."""
    job = LogIngest(spark, args.folder, table_format=args.format)
    job.run(args.raw_root, args.leagues, args.years)
    return job.file_statuses().groupBy("status").count()


def load_regions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the region table from the master files."""
    return master_load.load_player_regions(
        spark, args.raw_root, args.regions, args.reports, args.leagues, args.format
    )


def master_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Join the leagues, tournaments, teams and players of the master files into one wide table."""
    return master_load.read_master_table(
        spark, args.raw_root, args.reports, args.leagues
    )


def merge_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the current player files into the history of players and teams."""
    history = PlayerHistory(spark, args.folder)
    history.merge(RawZone(spark, args.raw_root, args.leagues).master_records("players"))
    return history.read()


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the stats table into the serving table used for lookups."""
    staging = stats_table(spark, args.stats, args.format)
    return maintenance.compact(staging, serving_table(spark, args.serving, args.format))


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate the stats table and quarantine partially written games."""
    return maintenance.repair(
        *(
            stats_table(spark, path, args.format)
            for path in (args.stats, args.quarantine)
        )
    )


def best_teams(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full pipeline on the input tables to select the top five players per league and region."""
    names = ["game_events", "game_mappings", "leagues", "teams", "players"]
    return team_building.run_regional_teams_pipeline(
        *(read_input(spark, args.data_dir, name) for name in names), args.folder
    )


def round_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write all reports on rounds and kills from one pass over the feed."""
    events_df, mappings_df = (
        read_input(spark, args.data_dir, name)
        for name in ["game_events", "game_mappings"]
    )
    return write_round_reports(events_df, mappings_df, args.folder)[
        "round_results"
    ].read()


def _open_scout(spark: SparkSession, args: Namespace) -> Scout:
    return Scout.open(spark, args.stats, args.regions, args.format)


def compose_team(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sample a shortlist and select its top five players."""
    return _open_scout(spark, args).compose_team(
        args.league, args.region, args.size, args.seed
    )


def staff_team(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sample a shortlist, select its top five players and assign each a role with an explanation."""
    return _open_scout(spark, args).staff_team(
        args.league, args.region, args.size, args.seed
    )


def replacements(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the best replacements for a player."""
    return _open_scout(spark, args).replacements(
        args.player_id, args.teammates, args.league, args.region
    )


def briefing(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare a player's recent form with that of their best replacements."""
    return _open_scout(spark, args).briefing(
        args.player_id, args.teammates, args.league, args.region, args.year
    )


def evidence(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show per-season percentiles for the given players."""
    return _open_scout(spark, args).evidence(args.player_ids, args.league, args.year)


def random_players(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sample an exact number of players from a league."""
    return _open_scout(spark, args).random_players(args.league, args.count, args.seed)


def player_stats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show stats per game and side for the given players."""
    return _open_scout(spark, args).player_stats(
        args.player_ids, args.league, args.year
    )


def load_map_stats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the per-map stats table from the event table."""
    table = map_stats_table(spark, args.map_stats)
    table.replace_all(player_map_stats(Dataset(spark, args.data_dir).logs()))
    return table.read()


def player_maps(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show per-map stats for the given players, optionally filtered to one map."""
    scout = Scout.open(spark, args.stats, args.regions, args.format, args.map_stats)
    return scout.player_map_stats(args.player_ids, args.map, args.league, args.year)


def player_regions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the regions of the given players."""
    return _open_scout(spark, args).players_region(args.player_ids)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a directory of input tables."""
    return QUERIES[args.query](spark, args.data_dir)


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job that watches the input table directories for new files."""
    job_class, source_tables, lookup_table = STREAMS[args.stream]
    inputs = [
        read_input_stream(spark, input_path(args.data_dir, name), name)
        for name in source_tables
    ]
    if lookup_table:
        lookup_df = read_input(spark, args.data_dir, lookup_table)
        inputs.append(
            get_first_valid_mappings(lookup_df)
            if lookup_table == "game_mappings"
            else lookup_df
        )
    job = job_class(spark, args.folder, args.interval)
    job.run(*inputs).awaitTermination()
    return job.read()


COMMANDS: dict[Callable[[SparkSession, Namespace], DataFrame], str] = {
    sync: "source raw_root --leagues --years --verify",
    load_files: "raw_root stats reports --leagues --years --mode --strict --format",
    load_feed: "data_dir stats reports --leagues --years --mode --strict --format",
    refresh: "source folder --leagues --years --format",
    load_economy: "data_dir economy reports --format",
    unpack: "raw_root reports --leagues --years",
    ingest: "raw_root folder --leagues --years --format",
    load_regions: "raw_root regions reports --leagues --format",
    master_table: "raw_root reports --leagues",
    merge_history: "raw_root folder --leagues",
    compact: "stats serving --format",
    repair: "stats quarantine --format",
    best_teams: "data_dir folder",
    round_reports: "data_dir folder",
    compose_team: "stats regions --league --region --size --seed --format",
    staff_team: "stats regions --league --region --size --seed --format",
    replacements: "stats regions player_id --teammates --league --region --format",
    briefing: "stats regions player_id --teammates --league --region --year --format",
    evidence: "stats regions player_ids --league --year --format",
    random_players: "stats regions league count --seed --format",
    player_stats: "stats regions player_ids --league --year --format",
    load_map_stats: "data_dir map_stats",
    player_maps: "stats regions map_stats player_ids --map --league --year --format",
    player_regions: "stats regions player_ids --format",
    query: "query data_dir",
    stream: "stream data_dir folder --interval",
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="scoutline", description="Match statistics and scouting on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        for name in arg_names.split():
            subparser.add_argument(name, **ARGUMENTS[name])
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to show",
        )
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    try:
        result_df = args.run(session_builder().getOrCreate(), args)
    except (ScoutlineError, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"scoutline: {error}") from error
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
