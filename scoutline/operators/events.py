"""Parse raw event JSON into named, typed events.

Feed rows and whole log files are parsed into the same columns, so downstream operators work on both. The
typed columns are plain projections, so Spark prunes those that a query does not use.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.functions.evaluation import evaluate_once
from scoutline.functions.game import kill_flag, round_damage
from scoutline.functions.json_values import (
    as_string,
    get_array_elements,
    get_integer,
    json_type,
    may_contain_quoted_object,
    parse_object_entries,
    parse_with_sentinel,
    get_variant,
    extract_complete_value,
)
from scoutline.functions.times import parse_utc_millis
from scoutline.schemas import (
    ABILITY_USE,
    CONFIGURATION,
    ENVELOPE_KEYS,
    EVENT_FIELD_SCHEMAS,
    GAME_VERDICT,
    HIT,
    NOISE_EVENTS,
    PURCHASE,
)
from scoutline.session import allow_duplicate_json_keys


def has_event_name(*names: str) -> Column:
    return F.col("event_name").isin(*names)


def is_noise() -> Column:
    """Return whether the event name is in ``NOISE_EVENTS``, or null if the name is null."""
    return has_event_name(*NOISE_EVENTS)


def is_signal() -> Column:
    """Return true for non-noise events with an ``event_pos``, including those with unknown or null names."""
    return F.isnotnull("event_pos") & ~is_noise().eqNullSafe(True)


def parse_events(df: DataFrame, parts: Sequence[str] = ()) -> DataFrame:
    """Parse each row's JSON ``body`` into typed columns. No rows are dropped.

    All events get ``event_name``, ``seq_num``, ``round_num`` and ``wall_time``. The name is the first non-envelope
    key, or null if there is none or the body is not a complete JSON object. ``parts`` lists additional keys of
    ``EVENT_FIELD_SCHEMAS`` to parse. Fields that are missing, null or of the wrong JSON type become null.
    """
    allow_duplicate_json_keys(df.sparkSession)
    parsed, event, event_name, typed_columns = _build_parse_expressions(tuple(parts))
    events = (
        df.withColumn("parsed", parsed)
        .withColumn("event", event)
        .withColumn("event_name", event_name)
    )
    return events.withColumns(typed_columns).drop("parsed", "event")


def parse_events_named(df: DataFrame, *names: str) -> DataFrame:
    """Return parsed events with the given names. A substring prefilter skips bodies that cannot match."""
    may_match = F.contains("body", F.lit("\\u"))
    for name in names:
        may_match = F.contains("body", F.lit(name)) | may_match
    return parse_events(df.filter(may_match), names).filter(has_event_name(*names))


def unwrap_events(df: DataFrame) -> DataFrame:
    """Like ``parse_events``, but for any payload schema: add ``metadata`` and ``payload`` as JSON strings."""
    allow_duplicate_json_keys(df.sparkSession)

    def extract_json(key: Column) -> Column:
        # The string map drops the quotes around JSON strings, so re-parse all but plain objects as variants.
        text = F.try_element_at("texts", key)
        value = F.try_element_at(parse_object_entries("body"), key)
        is_object = text.startswith("{") & (
            ~may_contain_quoted_object("body") | (json_type(value) == "object")
        )
        return F.when(is_object, text).when(
            F.map_contains_key("texts", key), F.to_json(value)
        )

    events = df.withColumn("parsed", parse_with_sentinel("body", "map<string, string>"))
    events = events.withColumn(
        "texts", extract_complete_value("parsed", "body", "map<string, string>")
    )
    events = events.withColumn("event_name", _first_own_key(F.map_keys("texts")))
    events = events.withColumns(
        {
            "metadata": extract_json(F.lit("metadata")),
            "payload": extract_json(F.col("event_name")),
        }
    )
    events = events.withColumn(
        "event",
        F.struct(
            F.from_json("metadata", EVENT_FIELD_SCHEMAS["metadata"]).alias("metadata")
        ),
    )
    return events.withColumns(_get_part_columns("metadata")).drop(
        "parsed", "texts", "event"
    )


def split_log_files(files: DataFrame) -> DataFrame:
    """Explode each log's ``file_text`` into one ``body`` per event, with a zero-based ``event_pos``.

    A file without events yields one row with a null position so that it can be reported. On that row,
    ``is_readable`` distinguishes an empty array from text that is not a complete JSON array of objects.
    """
    allow_duplicate_json_keys(files.sparkSession)
    all_start_with_brace = F.expr(
        "forall(bodies, body -> startswith(body, '{') IS TRUE) IS TRUE"
    )
    is_object_array = F.isnotnull(
        F.from_json("file_text", "array<struct<unused: string>>")
    )
    is_readable = all_start_with_brace & (
        ~may_contain_quoted_object("file_text") | is_object_array
    )
    logs = files.withColumn("parsed", parse_with_sentinel("file_text", "array<string>"))
    logs = logs.withColumn(
        "bodies", extract_complete_value("parsed", "file_text", "array<string>")
    )
    logs = logs.withColumn("is_readable", is_readable)
    events = logs.selectExpr(
        "*", "posexplode_outer(IF(is_readable, bodies, NULL)) AS (event_pos, body)"
    )
    return events.withColumn("event_pos", F.expr("bigint(event_pos)")).drop(
        "file_text", "parsed", "bodies"
    )


@cache
def is_malformed() -> Column:
    """Return whether an event is missing data required for its type. All three payloads must already be parsed."""
    payload = parse_object_entries("body")[F.col("event_name")]
    # A null kill flag is valid but a missing one is not; only the untyped payload distinguishes the two.
    is_kill_flag_missing = F.isnull("kill_event") & F.isnull(
        get_variant(payload, "$.killEvent")
    )
    return (
        F.when(F.isnull("event_name"), True)
        .when(is_noise(), False)
        .when(F.isnull("seq_num"), True)
        .when(
            has_event_name(HIT),
            F.expr("round_num IS NULL OR victim_slot IS NULL OR damage IS NULL")
            | is_kill_flag_missing,
        )
        .when(has_event_name(CONFIGURATION), F.isnull("config_round"))
        .when(F.isnotnull("winner_slot") | _has_obvious_object_payload(), False)
        .otherwise(json_type(payload) != "object")
    )


def _has_obvious_object_payload() -> Column:
    """Check that a brace follows every occurrence of the event name in the body, as a fast path to avoid re-parsing."""
    quoted_name = F.concat(F.lit('"'), "event_name", F.lit('"'))
    remainder = F.replace("body", F.concat(quoted_name, F.lit(":{")), F.lit(""))
    return ~F.contains("body", F.lit("\\")) & ~F.contains(remainder, quoted_name)


def _first_own_key(keys: Column) -> Column:
    for key in ENVELOPE_KEYS:
        keys = F.array_remove(keys, key)
    return F.get(keys, 0)


def _extract_slot_pairs(teams: Column) -> Column:
    """Extract one ``(team_slot, player_slot)`` pair per player listed in a configuration event."""

    def parse_team(team: Column) -> Column:
        players = F.transform(
            get_array_elements(team, "$.playersInTeam"),
            lambda player: get_integer(player, "$.value"),
        )
        return F.struct(
            get_integer(team, "$.teamId.value").alias("slot"), players.alias("players")
        )

    def to_slot_pairs(team: Column) -> Column:
        team_slots = F.array_repeat(team.slot, F.size(team.players))
        return F.arrays_zip(team_slots, team.players).cast(
            "array<struct<team_slot: int, player_slot: int>>"
        )

    return F.flatten(
        F.transform(
            F.transform(get_array_elements(teams, "$"), parse_team), to_slot_pairs
        )
    )


def _parse_cost(cost: Column) -> Column:
    """Parse a 32-bit cost from a JSON integer or digit string (the format varies by season); null if invalid."""
    digits = F.regexp_extract(as_string(cost), r"\A[0-9]+\z", 0)
    return F.coalesce(get_integer(cost, "$"), digits.try_cast("int"))


@cache
def _get_part_columns(part: str) -> dict[str, Column]:
    """Return the typed column expressions for one top-level event field."""

    def get_field(path: str) -> Column:
        return F.col(f"event.{part}.{path}")

    if part == "metadata":
        return {
            "seq_num": get_field("sequenceNumber"),
            "round_num": get_field("currentGamePhase.roundNumber"),
            "wall_time": parse_utc_millis(get_field("wallTime")),
        }
    if part == "platformGameId":
        return {"stated_game_id": as_string("event.platformGameId")}
    if part == HIT:
        columns = {
            "causer_slot": get_field("causerId.value"),
            "victim_slot": get_field("victimId.value"),
            "exact_damage": get_field("damageDealt"),
            "damage": round_damage(get_field("damageDealt")),
            "kill_event": get_field("killEvent"),
            "is_kill": kill_flag(get_field("killEvent")),
        }
    elif part == CONFIGURATION:
        columns = {
            "config_round": get_field("spikeMode.currentRound"),
            "attacker_slot": get_field("spikeMode.attackingTeam.value"),
            "seats": _extract_slot_pairs(get_field("teams")),
            "map_name": as_string(get_field("selectedMap")),
        }
    elif part == PURCHASE:
        columns = {
            "buyer_slot": get_field("playerId.value"),
            "cost": _parse_cost(get_field("cost")),
        }
    elif part == ABILITY_USE:
        columns = {
            "user_slot": get_field("playerId.value"),
            "ability": as_string(get_field("ability")),
        }
    elif part == GAME_VERDICT:
        columns = {"game_winner_slot": get_field("winningTeam.value")}
    else:
        columns = {
            "winner_slot": get_field("winningTeam.value"),
            "cause": as_string(get_field("cause")),
        }
    # A payload key that does not match the event name is only an annotation, so its columns are null.
    matches_event_name = has_event_name(part)
    return {
        name: F.when(matches_event_name, column) for name, column in columns.items()
    }


@cache
def _build_parse_expressions(
    parts: tuple[str, ...],
) -> tuple[Column, Column, Column, dict[str, Column]]:
    all_parts = ["metadata", *parts]
    schema = (
        "struct<"
        + ", ".join(f"{part}: {EVENT_FIELD_SCHEMAS[part]}" for part in all_parts)
        + ">"
    )
    event_name = evaluate_once(
        F.when(F.isnotnull("event"), _first_own_key(F.json_object_keys("body")))
    )
    typed_columns = {
        name: column
        for part in all_parts
        for name, column in _get_part_columns(part).items()
    }
    return (
        parse_with_sentinel("body", schema),
        extract_complete_value("parsed", "body", schema),
        event_name,
        typed_columns,
    )
