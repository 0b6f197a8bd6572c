from datetime import datetime

from scoutline.jobs.player_history import PlayerHistory
from tests.support.compare import assert_rows
from tests.support.folders import make_dataframe


def make_player_record(player_id, day, team_id, status="active"):
    updated_at = f"2023-01-{day:02}T00:00:00Z"
    return {
        "id": player_id,
        "home_team_id": team_id,
        "status": status,
        "updated_at": updated_at,
        "league_alias": "north",
    }


def make_history_row(player_id, start_day, end_day, team_id, is_active=True):
    return (
        player_id,
        datetime(2023, 1, start_day),
        end_day and datetime(2023, 1, end_day),
        team_id,
        is_active,
        end_day is None,
    )


def test_merge_handles_late_arriving_and_duplicate_records(cluster, tmp_path):
    history = PlayerHistory(cluster, str(tmp_path), buckets=2)
    initial_batch = [
        make_player_record("1", 1, "7"),
        make_player_record("1", 9, "7"),
        make_player_record("2", 1, None),
        make_player_record("2", 2, ""),
        make_player_record("x", 1, "7"),
    ]
    history.merge(make_dataframe(cluster, "players", initial_batch))
    assert_rows(
        history.read(),
        [make_history_row(1, 1, None, 7), make_history_row(2, 1, None, None)],
    )

    tied_records = [
        make_player_record("1", 5, None),
        make_player_record("1", 5, "3"),
        make_player_record("1", 5, "8", "Active"),
    ]
    history.merge(
        make_dataframe(
            cluster,
            "players",
            [
                *tied_records,
                make_player_record("1", 1, "7"),
                make_player_record("x", 1, "7"),
                make_player_record("3", 32, "7"),
            ],
        )
    )
    split_intervals = [
        make_history_row(1, 1, 5, 7),
        make_history_row(1, 5, 9, 8, False),
        make_history_row(1, 9, None, 7),
    ]
    assert_rows(history.read(), [*split_intervals, make_history_row(2, 1, None, None)])
    assert_rows(
        history.quarantine.read().select("id", "reason"),
        [("x", "bad_id"), ("3", "bad_time")],
    )
