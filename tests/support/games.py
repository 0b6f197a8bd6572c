"""Test data builders for events, mappings and stats. All IDs and names are synthetic."""

import json
from datetime import UTC, datetime

# IDs have 18 digits and differ by 1, which exposes precision loss from any cast to double.
GAME, TOURNAMENT, TEAM, PLAYER = (n * 10**17 for n in (1, 2, 3, 4))
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
SQUADS = {17: [1, 2, 3, 4, 5], 18: [6, 7, 8, 9, 10]}


def slot(number):
    return {"value": number}


def event(name, payload, round_num=1, **metadata):
    metadata = {
        "sequenceNumber": 1,
        "currentGamePhase": {"roundNumber": round_num},
        **metadata,
    }
    return {"metadata": metadata, name: payload}


def configuration(round_num, attacking_team, rosters=SQUADS, **fields):
    teams = [
        {"teamId": slot(team), "playersInTeam": list(map(slot, players))}
        for team, players in rosters.items()
    ]
    mode = {"currentRound": round_num, "attackingTeam": slot(attacking_team)}
    return event(
        "configuration", {"spikeMode": mode, "teams": teams, **fields}, round_num
    )


def hit(round_num, causer, victim, damage=10, kill=False, **metadata):
    payload = {
        "causerId": slot(causer),
        "victimId": slot(victim),
        "location": "BODY",
        "damageDealt": damage,
    }
    return event("damageEvent", {**payload, "killEvent": kill}, round_num, **metadata)


def verdict(round_num, winner, cause="ELIMINATION"):
    return event(
        "roundDecided", {"winningTeam": slot(winner), "cause": cause}, round_num
    )


def game_verdict(winner):
    return event("gameDecided", {"winningTeam": slot(winner)})


def purchase(number, round_num, player, cost):
    return event(
        "itemBought",
        {"playerId": slot(player), "cost": cost},
        round_num,
        sequenceNumber=number,
    )


def ability_use(number, round_num, player, ability):
    return event(
        "abilityUsed",
        {"playerId": slot(player), "ability": ability},
        round_num,
        sequenceNumber=number,
    )


def two_round_game(first_round=1):
    """Build events for two rounds in which each player hits their counterpart on the other team once per round.

    Damage is 10 * slot + 0.5, then 10 * slot + 1.5. The teams alternate attacking, and attackers' hits are kills.
    """
    events = []
    for round_num, attacking_team, extra_damage in [
        (first_round, 17, 0.5),
        (first_round + 1, 18, 1.5),
    ]:
        events.append(configuration(round_num, attacking_team))
        for causer in range(1, 11):
            victim = (causer + 4) % 10 + 1
            events.append(
                hit(
                    round_num,
                    causer,
                    victim,
                    10 * causer + extra_damage,
                    causer in SQUADS[attacking_team],
                )
            )
    return events


def two_round_stats(game=1, year=2024, league="north"):
    """Return the 20 expected stats rows for ``two_round_game``, derived by hand with half-even rounding."""
    rows = []
    for player in range(1, 11):
        opponent = (player + 4) % 10 + 1
        team = 17 if player <= 5 else 18
        for extra_damage, attacking_team in [(0, 17), (2, 18)]:
            mode = "A" if team == attacking_team else "D"
            totals = (10 * player + extra_damage, 10 * opponent + extra_damage)
            row_key = (TOURNAMENT, GAME + game, TEAM + team, mode, PLAYER + player)
            rows.append((*row_key, *totals, int(mode == "A"), year, league))
    return rows


def mapping(game=1, league="north", **fields):
    """Build a valid ``game_mappings`` row for the log ``srv:{game}``."""
    return {
        "platform_game_id": f"srv:{game}",
        "esports_game_id": str(GAME + game),
        "tournament_id": str(TOURNAMENT),
        "team_mapping": {str(team): str(TEAM + team) for team in SQUADS},
        "participant_mapping": {
            str(player): str(PLAYER + player) for player in range(1, 11)
        },
        "league_alias": league,
        "file_pos": game,
        "received_at": NOON,
        **fields,
    }


def feed_rows(events, game=1, year=2024, league="north"):
    """Build the ``game_events`` rows for one log. String events are used as is; others are serialized as JSON."""
    log_fields = {
        "league_alias": league,
        "year": year,
        "platform_game_id": f"srv:{game}",
        "received_at": NOON,
    }
    bodies = (
        item if isinstance(item, str) else json.dumps(item, separators=(",", ":"))
        for item in events
    )
    return [
        {**log_fields, "event_pos": pos, "body": body}
        for pos, body in enumerate(bodies)
    ]


def stats_row(
    game=1,
    player=1,
    kills=0,
    dealt=0,
    taken=0,
    team=1,
    mode="A",
    year=2024,
    league="north",
):
    """Build a ``stored_stats`` row with small game, team and player IDs (no 18-digit offset)."""
    return (TOURNAMENT, game, team, mode, player, dealt, taken, kills, year, league)


def request(request_id, **fields):
    return {"request_id": request_id, "requested_at": NOON, **fields}
