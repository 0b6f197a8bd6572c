"""Tests that streaming jobs match the batch results regardless of arrival order or restarts."""

import json
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scoutline.functions.aggregates import try_sum_columns
from scoutline.plans.dataset import Dataset
from scoutline.plans.definitions import build_sql_definition
from scoutline.sources.table import Table
from scoutline.sources.tree import Tree
from scoutline.streaming.base import read_input_stream
from scoutline.streaming.feed import EventClassifier, FeedMonitor
from scoutline.streaming.ingest import LogIngest
from scoutline.streaming.late_mappings import LateMappings
from scoutline.streaming.player_totals import PlayerTotals
from scoutline.streaming.round_sides import RoundSides
from scoutline.streaming.scoreboard import LiveScoreboard
from scoutline.streaming.team_requests import TeamRequestDesk
from tests.support import games
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.crashes import crash_in
from tests.support.folders import (
    make_arrow_table,
    list_data_files,
    write_file,
    write_inputs,
    write_mapping_file,
)
from tests.support.games import GAME, PLAYER, TEAM, two_round_game, two_round_stats

OVERFLOW_EVENTS = [*two_round_game(), *[games.hit(1, 1, 6, 9e18)] * 2]


class StreamingFileSource:
    """A streaming file source directory for one input table."""

    def __init__(self, spark, parent: Path, name: str):
        self.name, self.folder = name, parent / name
        self.folder.mkdir()
        self.stream = read_input_stream(spark, str(self.folder), name)

    def deliver(self, rows):
        table = make_arrow_table(self.name, rows) if isinstance(rows, list) else rows
        pq.write_table(table, self.folder / ".arriving")
        (self.folder / ".arriving").rename(
            self.folder / f"{len(os.listdir(self.folder))}.parquet"
        )


def run_stream_with_replay(job, input_dir, parent, table_names, *lookup_dfs):
    """Stream the tables in two shuffled halves, crashing after a write in the second half to force a replay."""
    sources = [StreamingFileSource(job.spark, parent, name) for name in table_names]
    run_args = [*(source.stream for source in sources), *lookup_dfs]
    for half in range(2):
        for source in sources:
            table = pq.read_table(f"{input_dir}/{source.name}.parquet")
            source.deliver(
                table.take(
                    random.Random(4).sample(range(len(table)), len(table))[half::2]
                )
            )
        if half:
            with crash_in(Table, "append_once", after=True):
                job.run(*run_args)
        job.run(*run_args)


STREAMING_CASES = {
    "feed_hours": (FeedMonitor, ["game_events"], lambda dataset: []),
    "scoreboard_totals": (
        LiveScoreboard,
        ["game_events"],
        lambda dataset: [dataset.mappings],
    ),
    "side_totals": (RoundSides, ["game_events"], lambda dataset: [dataset.mappings]),
    "file_waits": (LateMappings, ["game_files", "game_mappings"], lambda dataset: []),
    "season_totals": (PlayerTotals, ["stored_stats"], lambda dataset: []),
    "request_answers": (
        TeamRequestDesk,
        ["team_requests"],
        lambda dataset: [dataset["stored_stats"]],
    ),
}


@pytest.mark.parametrize("definition", STREAMING_CASES)
def test_stream_matches_batch_result(cluster, odd_dir, tmp_path, definition):
    job_class, table_names, get_lookups = STREAMING_CASES[definition]
    job = job_class(cluster, str(tmp_path / "job"))
    run_stream_with_replay(
        job, odd_dir, tmp_path, table_names, *get_lookups(Dataset(cluster, odd_dir))
    )
    assert assert_matches_sql(job.read(), build_sql_definition(definition), odd_dir)


def test_classified_events_are_stored_or_quarantined_exactly_once(
    cluster, odd_dir, tmp_path
):
    job = EventClassifier(cluster, str(tmp_path / "job"))
    run_stream_with_replay(job, odd_dir, tmp_path, ["game_events"])
    assert_matches_sql(job.read(), build_sql_definition("event_outcomes"), odd_dir)
    outcomes = dict(job.read().groupBy("outcome").sum("events").collect())
    assert (job.events.read().count(), job.quarantine.read().count()) == (
        outcomes["kept"],
        outcomes["quarantined"],
    )
    stored_df = job.events.read().join(
        Dataset(cluster, odd_dir)["game_events"],
        ["year", "platform_game_id", "event_pos"],
    )
    for row in stored_df.collect():
        event = json.loads(row.body)
        assert json.loads(row.payload) == event[row.event_name]
        assert json.loads(row.metadata or "null") == event.get("metadata")


def test_hit_is_buffered_until_roster_arrives_and_reassigned_by_earlier_roster(
    cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr("scoutline.streaming.base.BATCHES_PER_COMPACTION", 3)
    earlier_config = games.configuration(1, 18, {17: [1]})
    later_config = games.configuration(1, 17)
    rows = games.feed_rows([earlier_config, later_config, games.hit(1, 1, 6, 30, True)])
    mappings_df = Dataset(
        cluster, write_inputs(tmp_path, game_mappings=[games.mapping()])
    ).mappings
    job = RoundSides(cluster, str(tmp_path / "job"))
    source = StreamingFileSource(cluster, tmp_path, "game_events")
    expected = [
        [],
        [
            (TEAM + 17, "A", PLAYER + 1, 30, 0, 1),
            (TEAM + 18, "D", PLAYER + 6, 0, 30, 0),
        ],
        [(TEAM + 17, "D", PLAYER + 1, 30, 0, 1)],
    ]
    for row, totals in zip(rows[::-1], expected):
        source.deliver([row])
        job.run(source.stream, mappings_df)
        assert_rows(job.read(), [("north", 2024, "srv:1", *total) for total in totals])
    assert (
        job.rounds.versions.read().count() == 1
    ), "the third batch drops the superseded row"


def test_player_totals_writes_only_changed_players_without_state_store(
    cluster, tmp_path
):
    job = PlayerTotals(cluster, str(tmp_path / "job"))
    source = StreamingFileSource(cluster, tmp_path, "stored_stats")
    for rows in (two_round_stats(1), two_round_stats(1) + two_round_stats(2)[:1]):
        source.deliver(rows)
        assert not job.run(source.stream).lastProgress.stateOperators
    assert_rows(
        job.totals.versions.read().groupBy("batch_id").count(), [(0, 10), (1, 1)]
    )
    assert_rows(
        job.read().filter("games > 1"),
        [("north", 2024, PLAYER + 1, 2, 32, 182, 2, GAME + 2)],
    )


@pytest.mark.parametrize("job_class", [LiveScoreboard, RoundSides])
def test_damage_overflow_does_not_fail_stream(cluster, tmp_path, job_class):
    mappings_df = Dataset(
        cluster,
        write_inputs(tmp_path, game_mappings=[games.mapping(1), games.mapping(2)]),
    ).mappings
    job = job_class(cluster, str(tmp_path / "job"))
    source = StreamingFileSource(cluster, tmp_path, "game_events")
    source.deliver(
        games.feed_rows(two_round_game())
        + games.feed_rows(OVERFLOW_EVENTS, 2)
        + games.feed_rows(OVERFLOW_EVENTS, 3)
    )
    job.run(source.stream, mappings_df)
    grouped_by_game = (
        job.read().filter(f"player_id = {PLAYER + 1}").groupBy("platform_game_id")
    )
    assert_rows(
        grouped_by_game.agg(*try_sum_columns("damage_dealt")),
        [("srv:1", 22), ("srv:2", None)],
    )


def test_late_mapping_resolves_pending_file(cluster, tmp_path):
    job = LateMappings(cluster, str(tmp_path / "job"), interval="100 milliseconds")
    file_source = StreamingFileSource(cluster, tmp_path, "game_files")
    mapping_source = StreamingFileSource(cluster, tmp_path, "game_mappings")
    file_source.deliver(games.feed_rows(["[]"]))
    query = job.run(file_source.stream, mapping_source.stream)
    try:
        query.processAllAvailable()
        assert_rows(job.read(), [("north", 2024, "srv:1", "waiting", None, None)])
        mapping_source.deliver(
            [games.mapping(received_at=games.NOON.replace(second=2))]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read(), [("north", 2024, "srv:1", "late_mapping", GAME + 1, 2000)])


def test_each_log_file_is_ingested_exactly_once(spark, tmp_path):
    root = tmp_path / "raw zone"
    job = LogIngest(spark, str(tmp_path / "job"))
    write_mapping_file(root, map(games.mapping, [1, 3, 4]))
    for name in ["srv:1.json.gz", "srv:2.json"]:
        write_file(root, f"north/games/2024/{name}", two_round_game())
    with crash_in(Table, "append_once", call=1, after=True):
        job.run(str(root))
    job.run(str(root))
    assert_rows(job.read(), two_round_stats(1))
    assert_rows(
        job.file_statuses(),
        [("north", 2024, "srv:1", "ok"), ("north", 2024, "srv:2", "unmapped")],
    )

    # Add the missing mapping, an uncompressed copy of an ingested log, two copies of a log with a very old
    # modification time, and an empty file.
    write_mapping_file(root, map(games.mapping, [1, 2, 3, 4]))
    write_file(root, "north/games/2024/srv:1.json", two_round_game())
    for name in ["srv:3.json", "srv:3.json.gz"]:
        os.utime(
            write_file(root, f"north/games/2022/{name}", two_round_game()), (1000, 1000)
        )
    write_file(root, "north/games/2024/srv:4.json", "")
    with crash_in(Table, "append_once", call=4, after=True):
        job.run(str(root))
    job.run(str(root))
    assert_rows(
        job.read(), two_round_stats(1) + two_round_stats(2) + two_round_stats(3, 2022)
    )
    assert_rows(
        job.file_statuses().groupBy("status").count(), [("ok", 3), ("malformed_log", 1)]
    )

    files_before = [
        list_data_files(Path(table.path)) for table in (job.ledger, job.stats)
    ]
    job.run(str(root))
    assert [
        list_data_files(Path(table.path)) for table in (job.ledger, job.stats)
    ] == files_before
    assert_rows(
        job.waiting.read().select("platform_game_id", "status"),
        [("srv:4", "malformed_log")],
    )


def test_retries_unreadable_files_without_rereading_ingested_files(
    spark, tmp_path, monkeypatch
):
    root = tmp_path / "raw"
    job = LogIngest(spark, str(tmp_path / "job"), table_format="orc")
    write_mapping_file(root, map(games.mapping, range(1, 6)))
    file_names = ["srv:1.json", "srv:2.json.gz", "srv:3.json", "srv:4.json"]
    _, truncated_file, empty_file, _ = (
        write_file(root, f"north/games/2024/{name}", two_round_game())
        for name in file_names
    )
    write_file(root, "north/games/2024/srv:5.json", OVERFLOW_EVENTS)
    truncated_file.write_bytes(truncated_file.read_bytes()[:100])
    empty_file.write_text("")
    original_chunks = Tree.chunks
    outage_marker = write_file(tmp_path, "outage", "")
    access_log = tmp_path / "reads"

    def patched_chunks(tree, path):
        if outage_marker.exists() and "srv:1" in path:
            raise OSError("simulated failure of the storage")
        with access_log.open("a") as f:
            f.write(f"{path.rpartition('/')[2]}\n")
        return original_chunks(tree, path)

    monkeypatch.setattr(Tree, "chunks", patched_chunks)
    with pytest.raises(Exception, match="simulated failure"):
        job.run(str(root))
    outage_marker.unlink()
    job.run(str(root))
    assert_rows(job.read(), two_round_stats(1) + two_round_stats(4))

    access_log.write_text("")
    late_files = ["2024/srv:2.json.gz", "2024/srv:3.json", "2023/srv:4.json"]
    for name in late_files:
        write_file(root, f"north/games/{name}", two_round_game())
    job.run(str(root))
    assert sorted(access_log.read_text().split()) == [name[5:] for name in late_files]
    expected = [
        row for game in (1, 2, 3, 4) for row in two_round_stats(game)
    ] + two_round_stats(4, 2023)
    assert_rows(spark.read.orc(job.stats.path).select(job.stats.columns), expected)
