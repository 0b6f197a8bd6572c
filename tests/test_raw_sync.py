"""Tests for syncing upstream files. All file contents, including the corrupt ones, are synthetic."""

from hashlib import md5

import pytest
from pyspark import TaskContext

from scoutline.jobs.raw_sync import sync_game_files, sync_master_files
from scoutline.sources.tree import Tree
from tests.support import games
from tests.support.compare import assert_rows
from tests.support.folders import write_file, write_mapping_file

FILE_CONTENTS = {(2023, 1): '[{"é":1}]\r\n', (2024, 1): '[{"cut', (2024, 2): ""}


def read_files_recursively(root):
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def make_report_row(year, game, action, text):
    path = f"north/games/{year}/srv:{game}.json"
    data = text.encode()
    return (
        "north",
        year,
        f"srv:{game}",
        action,
        path,
        len(data),
        md5(data).hexdigest(),
    )


@pytest.fixture
def source(tmp_path):
    root = tmp_path / "up stream"
    path_traversal_mapping = games.mapping(
        platform_game_id="../../esports-data/mapping_data"
    )
    mappings = [
        games.mapping(1),
        games.mapping(1),
        games.mapping(2, tournament_id=None),
        games.mapping(3),
        path_traversal_mapping,
    ]
    write_mapping_file(root, [*mappings, games.mapping(platform_game_id=None)])
    for (year, game), text in FILE_CONTENTS.items():
        write_file(
            root,
            f"north/games/{year}/srv:{game}.json" + (".gz" if game == 1 else ""),
            text,
        )
    write_file(root, "north/games/2024/srv:unmapped.json", "[]")
    write_file(root, "south/games/2024/srv:1.json", "[]")
    return root


def test_sync_copies_only_mapped_files_and_skips_existing(spark, source, tmp_path):
    target = tmp_path / "raw zone"
    sync_game_files(spark, str(source), str(target), years=[2023])
    assert read_files_recursively(target) == {
        "north/games/2023/srv:1.json": FILE_CONTENTS[2023, 1].encode()
    }

    write_file(target, "north/games/2023/srv:1.json", "edited")
    report_df = sync_game_files(spark, str(source), str(target))
    copied = [
        make_report_row(2024, game, "copied", FILE_CONTENTS[2024, game])
        for game in (1, 2)
    ]
    missing_ids = ["srv:3", "../../esports-data/mapping_data"]
    missing = [
        ("north", None, game_id, "missing", None, None, None) for game_id in missing_ids
    ]
    assert_rows(
        report_df, [make_report_row(2023, 1, "skipped", "edited"), *copied, *missing]
    )
    assert len(read_files_recursively(target)) == 3
    unverified_report_df = sync_game_files(
        spark, str(source), str(target), verify=False
    )
    assert_rows(
        unverified_report_df.groupBy("action", "md5_hex").count(),
        [("skipped", None, 3), ("missing", None, 2)],
    )


def test_corrupt_archive_leaves_no_partial_file_and_does_not_abort_sync(
    spark, source, tmp_path
):
    archive_path = write_file(
        source, "north/games/2024/srv:3.json.gz", [{"n": n} for n in range(500_000)]
    )
    archive_path.write_bytes(archive_path.read_bytes()[:-1000])
    report_df = sync_game_files(spark, str(source), str(tmp_path / "raw"))
    assert_rows(
        report_df.filter("platform_game_id = 'srv:3'").select("action", "size_bytes"),
        [("failed", None)],
    )
    assert len(read_files_recursively(tmp_path / "raw")) == 3


def test_task_retry_after_copy_produces_same_report(
    spark, source, tmp_path, monkeypatch
):
    original_fingerprint = Tree.fingerprint

    def fail_first_attempt(tree, path):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of an executor")
        return original_fingerprint(tree, path)

    monkeypatch.setattr(Tree, "fingerprint", fail_first_attempt)
    report_df = sync_game_files(spark, str(source), str(tmp_path / "raw")).filter(
        "action <> 'missing'"
    )
    assert_rows(
        report_df,
        [
            make_report_row(*file_key, "copied", text)
            for file_key, text in FILE_CONTENTS.items()
        ],
    )


def test_master_files_are_decompressed_and_overwritten(spark, source, tmp_path):
    write_file(tmp_path / "raw", "north/esports-data/teams.json", [{"name": "stale"}])
    write_file(source, "north/esports-data/teams.json.gz", "[]")
    report_df = sync_master_files(spark, str(source), str(tmp_path / "raw"))
    assert_rows(report_df.groupBy("action").count(), [("copied", 2), ("missing", 3)])
    assert (
        read_files_recursively(tmp_path / "raw")["north/esports-data/teams.json"]
        == b"[]"
    )
