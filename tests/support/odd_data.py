"""Generate a small, seeded fuzz dataset with frequent edge cases. All data and corruption are synthetic."""

import copy
import json
import random
from datetime import timedelta
from pathlib import Path

from tests.support import games
from tests.support.folders import write_inputs
from tests.support.games import GAME, NOON, PLAYER, TEAM, TOURNAMENT

LEAGUES = ["north", "south east+%", "007"]
YEARS = [2022, 2023, 2024]
REGIONS = ["ISLES", "ISLES", "Isles", "ISLES ", "", None]
BAD_IDS = [None, "", "TBD", "1.0", "1e3", "\t7", "7\n", "٧", "9" * 19, "+", "1 2"]
INVALID_VALUES = [None, "3", 3.0, 3.5, True, [], [3], {}, {"value": "3"}, 2**40, ""]
PLAYERS, TEAMS, LOGS = 40, 8, 70


def _format_id(rng, number):
    return rng.choice(["{}"] * 6 + [" {} ", "+{}", "00{}"]).format(number)


def _random_master_id(rng, number):
    return rng.choice(BAD_IDS) if rng.random() < 0.08 else _format_id(rng, number)


def _random_squads(rng):
    rosters = copy.deepcopy(games.SQUADS)
    fault_type = rng.randrange(14)
    if fault_type == 0:
        rosters[17].append(1)
    elif fault_type == 1:
        rosters[18].append(2)
    elif fault_type == 2:
        rosters[18].pop()
    elif fault_type == 3:
        del rosters[rng.choice([17, 18])]
    elif fault_type == 4:
        rosters = {17: [], 18: []}
    return rosters


def _corrupt_value(rng, value):
    """Delete one field or element of an event, at any depth, or replace it with an invalid value."""
    key = rng.choice(list(value) if isinstance(value, dict) else range(len(value)))
    if value[key] and isinstance(value[key], dict | list) and rng.random() < 0.75:
        _corrupt_value(rng, value[key])
    elif rng.random() < 0.3:
        del value[key]
    else:
        value[key] = copy.deepcopy(rng.choice(INVALID_VALUES))


def _random_events(rng, game):
    events = games.two_round_game()
    for round_num in [0, 1, 3, 13, 70, 20_000, 40_000]:
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            map_name = rng.choice(["Quarry", "quarry", "Ría", "", None, 7])
            attacking_team = rng.choice([17, 18, 18, 9])
            events.append(
                games.configuration(
                    round_num, attacking_team, _random_squads(rng), selectedMap=map_name
                )
            )
        for _ in range(rng.randrange(14)):
            damage = rng.choice([0, 0.5, 1.5, 2.5, 30, -3.5, 99.99])
            kill = rng.choice([True, True, False, None])
            events.append(
                games.hit(round_num, rng.randint(3, 8), rng.randint(3, 8), damage, kill)
            )
        for _ in range(rng.choice([0, 1, 1, 2])):
            winner = rng.choice([17, 17, 18, 18, 5, "17"])
            events.append(
                games.verdict(round_num, winner, rng.choice(["DEFUSAL", 4, None]))
            )
    schema_drift_payload = {
        "a/b": None,
        "cost": rng.choice([1, "1", 1.5, [], {}, True]),
    }
    events += [{"snapshot": [1]}, games.event("Snapshot", schema_drift_payload)]
    events += copy.deepcopy(rng.sample(events, 4))
    rng.shuffle(events)
    for pos, event in enumerate(events):
        event_time = NOON + timedelta(
            milliseconds=rng.choice([-700_000, 0, 1, 1500, 3000, 3001, 4_000_000])
        )
        iso_timestamp = f"{event_time:%Y-%m-%dT%H:%M:%S.%f}"[:-3] + "Z"
        wall_time = rng.choice(
            [iso_timestamp] * 12 + [None, "2024-02-30T00:00:00.000Z", "noon"]
        )
        metadata = {
            "sequenceNumber": pos + rng.choice([0, 0, 0, -3, 5]),
            "wallTime": wall_time,
        }
        if "metadata" in event:
            event["metadata"] = {
                **metadata,
                "currentGamePhase": event["metadata"]["currentGamePhase"],
            }
        event["platformGameId"] = rng.choice([f"srv:{game}"] * 8 + ["srv:other", 5])
        if rng.random() < 0.03:
            event.setdefault("damageEvent", games.hit(1, 1, 6)["damageEvent"])
    return events


def _random_log(rng, game):
    events = _random_events(rng, game)
    fault_type = rng.randrange(16)
    if fault_type < 5:
        for event in rng.sample(events, 3):
            _corrupt_value(rng, event)
    elif fault_type == 5:
        events.append(rng.choice(['{"metadata":{"sequenceNu', "[]", "7", "", "{}"]))
    elif fault_type == 6:
        events.append(
            games.hit(99, *rng.choice([(11, 1), (1, 11), (None, 1), (None, 11)]))
        )
    elif fault_type == 7:
        dropped_type = rng.choice(["configuration", "damageEvent"])
        events = [event for event in events if dropped_type not in event]
    return [
        (
            json.dumps(item, indent=1)
            if isinstance(item, dict) and rng.random() < 0.1
            else item
        )
        for item in events
    ]


def _make_auxiliary_events(game):
    """Generate purchase, ability and game result events. Even invalid ones do not affect the log's status."""
    rng, events = random.Random(game), []
    costs = [
        0,
        250,
        -5,
        "250",
        "007",
        "-5",
        " 5",
        "5\n",
        "٧",
        2**31 - 1,
        2**31,
        str(2**31),
        *INVALID_VALUES,
    ]
    for make_event, values in [
        (games.purchase, costs),
        (games.ability_use, ["Q", "q", "ｚ", "𝔸", "", None, 7, ["Q"]]),
    ] * 20:
        round_num = rng.choice([0, 1, 2, 13, 20_000] * 8 + INVALID_VALUES)
        player = rng.choice([2, 3, 4, 10, 11] * 8 + INVALID_VALUES)
        events.append(
            make_event(rng.randrange(60), round_num, player, rng.choice(values))
        )
    winners = rng.choices(
        [17, 18] * 4 + [5, "17", None, [17]], k=rng.choice([0, 1, 1, 1, 2])
    )
    return events + list(map(games.game_verdict, winners))


def _random_mapping(rng, game, league):
    teams = {
        str(slot): _format_id(rng, TEAM + n)
        for slot, n in zip((17, 18), rng.sample(range(TEAMS), 2))
    }
    players = {
        str(slot): _format_id(rng, PLAYER + n)
        for slot, n in enumerate(rng.sample(range(PLAYERS), 10), 1)
    }
    record = games.mapping(
        game, league, team_mapping=teams, participant_mapping=players
    )
    record["esports_game_id"] = _format_id(rng, GAME + game // 2)
    record["received_at"] = NOON + timedelta(
        microseconds=rng.choice([-5, 0, 999, 1001, 10**9])
    )
    fault_type = rng.randrange(30)
    if fault_type == 0:
        record[
            rng.choice(
                [
                    "platform_game_id",
                    "tournament_id",
                    "team_mapping",
                    "participant_mapping",
                ]
            )
        ] = None
    elif fault_type == 1:
        record["esports_game_id"] = rng.choice(BAD_IDS)
    elif fault_type == 2:
        players[rng.choice(["coach", "01", str(2**31)])] = "5"
    elif fault_type == 3:
        teams["17"] = rng.choice(BAD_IDS)
    elif fault_type == 4:
        teams.clear()
    elif fault_type < 9:
        players["11"] = players["4"]
    elif fault_type == 9:
        players["3"] = players["4"]
    return record


def _random_stats(rng):
    rows = []
    for game in range(90):
        league = rng.choice(LEAGUES)
        year = rng.choice(YEARS)
        tournament = TOURNAMENT + rng.randrange(4)
        for team in rng.sample(range(TEAMS), rng.choice([2] * 8 + [1, 3])):
            roster = rng.sample(
                range(4 * team, 4 * team + 6), rng.choice([5] * 8 + [1, 6])
            )
            for player, mode in (
                (player, mode)
                for player in roster
                for mode in rng.choice(["AD"] * 30 + ["A", "Da"])
            ):
                measures = (
                    100 * rng.randrange(3),
                    100 * rng.randrange(3),
                    rng.randrange(3),
                )
                row = (
                    tournament,
                    GAME + game % 70,
                    TEAM + team,
                    mode,
                    PLAYER + player,
                    *measures,
                    year,
                    league,
                )
                rows += [row] * (2 if game % 9 == 0 else 1)
    return rows


def _random_master_data(rng):
    def random_league_id():
        return _random_master_id(rng, rng.randrange(6))

    def make_records(count, **fields):
        factories = {"league_alias": lambda: rng.choice(LEAGUES), **fields}
        rows = [
            {field: factory() for field, factory in factories.items()}
            for _ in range(count)
        ]
        return [
            {**record, "file_pos": 2 * pos}
            for pos, record in enumerate(rows + rows[:3])
        ]

    def random_name():
        return rng.choice(["Ash", "ash", " Ash", "Åsa", "𝔸", "ｚ", "", None])

    def random_team_id():
        return _random_master_id(rng, TEAM + rng.randrange(TEAMS + 2))

    timestamps = [f"2023-01-0{day}T00:00:00Z" for day in range(1, 7)] + [
        None,
        "unknown",
        "2023-02-30T00:00:00Z",
    ]
    return {
        "leagues": make_records(
            14,
            league_id=random_league_id,
            name=random_name,
            region=lambda: rng.choice(REGIONS),
        ),
        "tournaments": make_records(
            16,
            id=lambda: _random_master_id(rng, TOURNAMENT + rng.randrange(5)),
            league_id=random_league_id,
            name=random_name,
            status=random_name,
        ),
        "teams": make_records(
            35, id=random_team_id, home_league_id=random_league_id, name=random_name
        ),
        "players": make_records(
            220,
            id=lambda: _random_master_id(rng, PLAYER + rng.randrange(3, PLAYERS)),
            home_team_id=lambda: rng.choice([str(TEAM), random_team_id()]),
            handle=random_name,
            first_name=random_name,
            last_name=random_name,
            status=lambda: rng.choice(["active"] * 4 + ["Active", None]),
            updated_at=lambda: rng.choice(timestamps),
        ),
    }


def _random_request(rng, request_id):
    player_ids = [
        PLAYER + n
        for n in rng.choices(range(PLAYERS + 2), k=rng.choice([0, 1, 5, 7, 14, 60]))
    ]
    return games.request(
        request_id,
        league_alias=rng.choice([*LEAGUES, *LEAGUES, None, None, "", "NORTH"]),
        league_region=rng.choice([*REGIONS, None, None, "MOON"]),
        year=rng.choice([*YEARS, None, None, 1999]),
        num_players=rng.choice([None, 0, -1, 1, 5, 20, 2**31 - 1]),
        player_ids=rng.choice(
            [player_ids, player_ids, player_ids, [None, *player_ids], None]
        ),
        unavailable_id=rng.choice([PLAYER + rng.randrange(PLAYERS)] * 5 + [None]),
    )


def write_fuzz_dataset(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    event_rows, file_rows, mappings = [], [], []
    for game in range(LOGS):
        league = rng.choice(LEAGUES)
        for _ in range(rng.choice([0, *[1] * 9, 2, 3])):
            mappings.append(
                _random_mapping(rng, game, rng.choice([league] * 15 + LEAGUES))
            )
        for year in rng.sample(YEARS, rng.choice([0, *[1] * 9, 2])):
            rows = games.feed_rows(
                _random_log(rng, game) + _make_auxiliary_events(game),
                game,
                year,
                league,
            )
            if game % 4:
                event_rows += [
                    {**row, "event_pos": 1000 * row["event_pos"] - 5000} for row in rows
                ]
            if game % 4 == 0 or game % 9 == 0:
                full_text = (
                    "[" + ",".join(row["body"] for row in rows if row["body"]) + "]\n"
                )
                file_text = rng.choice(
                    [full_text] * 14
                    + [full_text[:-9], "", "[]", '{"error":1}', "[null]", '["{}"]']
                )
                file_rows.append(
                    {**rows[0], "gzipped": rng.random() < 0.5, "file_text": file_text}
                )
    rng.shuffle(mappings)
    write_inputs(
        output_dir,
        game_events=event_rows,
        game_files=file_rows,
        game_mappings=[
            {**record, "file_pos": 3 * pos} for pos, record in enumerate(mappings)
        ],
        stored_stats=_random_stats(rng),
        team_requests=[_random_request(rng, request_id) for request_id in range(120)],
        **_random_master_data(rng),
    )
