"""Test the event parser against Python's JSON parser. The corrupt inputs are synthetic."""

import json
import random

from scoutline.operators.events import (
    is_malformed,
    parse_events,
    parse_events_named,
    split_log_files,
    unwrap_events,
)
from scoutline.operators.feed_checks import profile_payload_fields, audit_sequences
from scoutline.schemas import CONFIGURATION, HIT, VERDICT
from tests.support import games
from tests.support.compare import assert_rows
from tests.support.folders import make_dataframe

HIT_JSON = json.dumps(
    {"platformGameId": "srv:1", **games.hit(3, 1, 6, 12.5, True)}, separators=(",", ":")
)
NOT_OBJECTS = [
    "",
    " ",
    "null",
    "7",
    '"{}"',
    f"[{HIT_JSON}]",
    HIT_JSON[:-1],
    HIT_JSON.replace('"', "'"),
    '{"a":NaN}',
]
WITH_TRAILING_DATA = [
    HIT_JSON + suffix
    for suffix in [
        "x",
        "}",
        "]",
        ",",
        ",null",
        HIT_JSON,
        f",{HIT_JSON}",
        ',"b":1',
        "]}",
    ]
]


def strict_loads(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def at(value, path, *types):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) in types else None


def extract_int32(value, path):
    number = at(value, path, int)
    return number if number is not None and -(2**31) <= number < 2**31 else None


def expected_columns(body):
    event = strict_loads(body)
    event = event if isinstance(event, dict) else {}
    event_name = next(
        (key for key in event if key not in ("metadata", "platformGameId")), None
    )
    seq_num = at(event, "metadata.sequenceNumber", int)
    round_num = extract_int32(event, "metadata.currentGamePhase.roundNumber")
    hit, config = (
        event[event_name] if event_name == name else None
        for name in (HIT, CONFIGURATION)
    )
    damage = at(hit, "damageDealt", int, float)
    victim_slot = extract_int32(hit, "victimId.value")
    damage = round(damage) if damage is not None and abs(damage) < 2**63 else None
    seats = [
        {
            "team_slot": extract_int32(team, "teamId.value"),
            "player_slot": extract_int32(player, "value"),
        }
        for team in at(config, "teams", list) or []
        for player in at(team, "playersInTeam", list) or []
    ]
    is_complete = seq_num is not None and isinstance(event.get(event_name), dict)
    if event_name == HIT:
        is_complete = (
            is_complete
            and None not in (round_num, victim_slot, damage)
            and "killEvent" in hit
        )
    elif event_name == CONFIGURATION:
        is_complete = (
            is_complete and extract_int32(config, "spikeMode.currentRound") is not None
        )
    is_kill = int(at(hit, "killEvent", bool) is True) if event_name == HIT else None
    malformed = event_name not in ("snapshot", "observerTarget") and not is_complete
    hit_columns = extract_int32(hit, "causerId.value"), victim_slot, damage, is_kill
    return (
        event_name,
        seq_num,
        round_num,
        *hit_columns,
        seats if event_name == CONFIGURATION else None,
        malformed,
    )


def generate_mutations(texts, count):
    """Yield fuzzed texts, each with a JSON token inserted or substituted for a few characters."""
    rng = random.Random(3)
    tokens = [
        *'{}[]",:.-0 9e\\\n',
        "null",
        "true",
        '"x"',
        "[]",
        "{}",
        "1.0",
        '"a":1,',
        "é",
        "99999999999",
    ]
    for _ in range(count):
        text = rng.choice(texts)
        start = rng.choice(
            [i + 1 for i, char in enumerate(text) if char in ":[{"]
            + list(range(0, len(text), 9))
        )
        end = min(
            (i for i in range(start, len(text)) if text[i] in ",}"), default=start
        )
        yield text[:start] + rng.choice(tokens) + text[
            rng.choice([start, start + 1, end, end, end + 1]) :
        ]


def sample_events():
    metadata = {
        "sequenceNumber": 8,
        "wallTime": "2024-01-31T23:59:59.123Z",
        "currentGamePhase": {"roundNumber": 3},
    }
    events = [
        games.hit(3, 1, 6, 12.5, True),
        games.hit(3, 10, 2, 40, None),
        games.configuration(3, 17, {17: [1, 2], 18: [6]}, selectedMap="Ría"),
        games.verdict(3, 17),
        games.event(
            "snapshot",
            {"players": [{"playerId": {"value": 7}, "position": {"x": 9, "y": -3.5}}]},
        ),
        games.event("itemBought", {"cost": "5"}),
    ]
    for event in events:
        fields = [("platformGameId", "srv:1"), *{**event, "metadata": metadata}.items()]
        for ordered_fields in (fields, fields[::-1], fields[1:] + fields[:1]):
            yield json.dumps(
                dict(ordered_fields), separators=(",", ":"), ensure_ascii=False
            )


def test_parse_events_matches_strict_json_parser(spark):
    samples = list(sample_events())
    duplicate_key_json = HIT_JSON.replace('"location"', '"damageDealt":1,"location"')
    bodies = [
        *samples,
        f" {HIT_JSON}\n",
        duplicate_key_json,
        *NOT_OBJECTS,
        *WITH_TRAILING_DATA,
        *generate_mutations(samples, 20_000),
    ]
    events_df = parse_events(
        make_dataframe(spark, "game_events", games.feed_rows(bodies)),
        [CONFIGURATION, HIT, VERDICT],
    )
    columns = [
        "event_name",
        "seq_num",
        "round_num",
        "causer_slot",
        "victim_slot",
        "damage",
        "is_kill",
        "seats",
    ]
    parsed_rows = (
        events_df.select("body", *columns, is_malformed().alias("malformed"))
        .toArrow()
        .to_pylist()
    )
    assert len(parsed_rows) == len(bodies)
    for body, *values in (row.values() for row in parsed_rows):
        assert tuple(values) == expected_columns(body), body


def test_unwrap_events_preserves_any_payload_as_json(spark):
    samples = list(sample_events())
    payloads = [
        '"5"',
        "5",
        "null",
        '"null"',
        "[1]",
        '"{}"',
        '"\\u007b}"',
        '{"text":"{"}',
    ]
    string_metadata_json = '{"metadata":"{\\"sequenceNumber\\":1}","note":{}}'
    edge_cases = [
        string_metadata_json,
        *(f'{{"note":{payload}}}' for payload in payloads),
        *NOT_OBJECTS,
        *WITH_TRAILING_DATA,
    ]
    events_df = unwrap_events(
        make_dataframe(
            spark,
            "game_events",
            games.feed_rows([*edge_cases, *generate_mutations(samples, 5000)]),
        )
    )
    for body, *values, payload in events_df.select(
        "body", "event_name", "seq_num", "round_num", "payload"
    ).collect():
        assert tuple(values) == expected_columns(body)[:3], body
        assert (
            payload is None
            if values[0] is None
            else json.loads(payload) == json.loads(body)[values[0]]
        ), body


def test_split_log_files_requires_complete_arrays_of_objects(spark):
    valid_log = f"[{','.join(list(sample_events())[::4])}]"
    edge_cases = [
        "",
        "[]",
        " [ ] ",
        "{}",
        "[null]",
        "[1]",
        "[[]]",
        "[{}],[]",
        "[{}]x",
        "[{},]",
        HIT_JSON,
    ]
    edge_cases += ['["{}"]', '[{"a":"{"}]', '[{},"\\u007b}"]']
    texts = [valid_log, *edge_cases, *generate_mutations([valid_log], 1500)]
    files_df = make_dataframe(
        spark,
        "game_files",
        [{"year": i, "file_text": text} for i, text in enumerate(texts)],
    )
    events_by_file = {}
    for row in split_log_files(files_df).orderBy("event_pos").collect():
        events = events_by_file.setdefault(row.year, [] if row.is_readable else None)
        if row.event_pos is not None:
            events.append(json.loads(row.body))
    for file_index, text in enumerate(texts):
        log = strict_loads(text)
        is_readable = isinstance(log, list) and all(
            isinstance(event, dict) for event in log
        )
        assert events_by_file[file_index] == (log if is_readable else None), text


def test_event_name_filter_matches_escaped_names_and_ignores_other_occurrences(spark):
    escaped_name_json = HIT_JSON.replace("damageEvent", "\\u0064amageEvent")
    other_event_json = json.dumps(
        {"refereeNote": {"text": "damageEvent"}, **games.hit(1, 1, 2)}
    )
    feed_df = make_dataframe(
        spark, "game_events", games.feed_rows([escaped_name_json, other_event_json])
    )
    assert_rows(
        parse_events_named(feed_df, HIT).select("event_pos", "damage"), [(0, 12)]
    )


def test_payload_profile_uses_first_duplicate_key_and_skips_non_objects(spark):
    bodies = [
        '{"buy":{"cost":"5","cost":5,"item":{"a":1,"a":2}}}',
        '{"buy":"{\\"cost\\":1}"}',
        '{"buy":[{"cost":1}]}',
    ]
    profile_df = profile_payload_fields(
        make_dataframe(spark, "game_events", games.feed_rows(bodies))
    )
    assert_rows(
        profile_df,
        [
            ("buy", "cost", "string", 1, 1, 2024, 2024),
            ("buy", "item", "object", 1, 1, 2024, 2024),
        ],
    )


def test_sequence_audit_counts_gaps_between_large_numbers(spark):
    events = [
        games.event("tick", {}, sequenceNumber=seq_num)
        for seq_num in [5, 2**62, 7, 7, "8"]
    ]
    audit_df = audit_sequences(
        make_dataframe(spark, "game_events", games.feed_rows(events))
    )
    assert_rows(audit_df, [("north", 2024, "srv:1", 5, 1, 1, 2**62 - 7, 2, 0)])
