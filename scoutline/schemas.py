"""Key columns and schemas. The library never infers a schema from data."""

# A season corresponds to one year folder within a league folder.
SEASON_KEY = ["league_alias", "year"]
# A log holds the events of one played game. Its mapping is shared across all years of the league.
LOG_KEY = [*SEASON_KEY, "platform_game_id"]
MAPPING_KEY = ["league_alias", "platform_game_id"]
ROUND_KEY = [*LOG_KEY, "round_num"]
# Stats are keyed by the global game id, which is the same for a replayed game and the original.
GAME_KEY = [*SEASON_KEY, "esports_game_id"]

MEASURES = ["damage_dealt", "damage_taken", "players_killed"]
PLAYER_SIDE_KEY = ["team_id", "team_mode", "player_id"]
STATS_COLUMNS = [
    "tournament_id",
    "esports_game_id",
    *PLAYER_SIDE_KEY,
    *MEASURES,
    "year",
    "league_alias",
]

TEAM_SIZE = 5
# Two teams, with one attack row and one defence row per player.
ROWS_PER_GAME = 2 * TEAM_SIZE * 2

LOG_FIELDS = "league_alias string, year int, platform_game_id string"
MEASURE_FIELDS = "damage_dealt bigint, damage_taken bigint, players_killed bigint"

GAME_STATS_SCHEMA = (
    "tournament_id bigint, esports_game_id bigint, team_id bigint, team_mode string, player_id bigint, "
    f"{MEASURE_FIELDS}, year int, league_alias string"
)
# Result of the data quality checks for a log.
LOG_OUTCOME_SCHEMA = (
    f"{LOG_FIELDS}, status string, tournament_id bigint, esports_game_id bigint, "
    f"summary array<struct<team_id bigint, team_mode string, player_id bigint, {MEASURE_FIELDS}>>"
)
PLAYER_REGIONS_SCHEMA = "league_region string, player_id bigint"

# An event is a JSON object with envelope fields and one payload, whose key is the event type.
ENVELOPE_KEYS = ["metadata", "platformGameId"]
CONFIGURATION = "configuration"
HIT = "damageEvent"
VERDICT = "roundDecided"
PURCHASE = "itemBought"
ABILITY_USE = "abilityUsed"
GAME_VERDICT = "gameDecided"
NOISE_EVENTS = ["snapshot", "observerTarget"]

# Spark coerces any JSON value to a string, and its parser loses its position in a mistyped array. Such fields
# are declared as variants, which preserve the JSON type until it is validated.
_SLOT_TYPE = "struct<value: int>"
EVENT_FIELD_SCHEMAS = {
    "metadata": "struct<sequenceNumber: bigint, wallTime: string, currentGamePhase: struct<roundNumber: int>>",
    "platformGameId": "variant",
    CONFIGURATION: (
        f"struct<spikeMode: struct<currentRound: int, attackingTeam: {_SLOT_TYPE}>, teams: variant, selectedMap: variant>"
    ),
    HIT: f"struct<causerId: {_SLOT_TYPE}, victimId: {_SLOT_TYPE}, damageDealt: double, killEvent: boolean>",
    VERDICT: f"struct<winningTeam: {_SLOT_TYPE}, cause: variant>",
    GAME_VERDICT: f"struct<winningTeam: {_SLOT_TYPE}>",
    PURCHASE: f"struct<playerId: {_SLOT_TYPE}, cost: variant>",
    ABILITY_USE: f"struct<playerId: {_SLOT_TYPE}, ability: variant>",
}

# Element schemas of the JSON array files under esports-data. Ids are strings: 18 digits lose precision as a double.
MASTER_RECORD_SCHEMAS = {
    "leagues": "league_id string, name string, region string",
    "tournaments": "id string, league_id string, name string, status string, time_zone string",
    "teams": "id string, home_league_id string, name string",
    "players": (
        "id string, home_team_id string, handle string, first_name string, last_name string, "
        "status string, created_at string, updated_at string"
    ),
}
MAPPING_RECORD_SCHEMA = (
    "platformGameId string, esportsGameId string, tournamentId string, "
    "teamMapping map<string, string>, participantMapping map<string, string>"
)
MAPPING_FIELDS = (
    "platform_game_id string, esports_game_id string, tournament_id string, "
    "team_mapping map<string, string>, participant_mapping map<string, string>, "
    "league_alias string, file_pos bigint"
)

INPUT_SCHEMAS = {
    "game_events": f"{LOG_FIELDS}, event_pos bigint, received_at timestamp, body string",
    "game_files": f"{LOG_FIELDS}, gzipped boolean, received_at timestamp, file_text string",
    "game_mappings": f"{MAPPING_FIELDS}, received_at timestamp",
    "stored_stats": GAME_STATS_SCHEMA,
    "leagues": f"{MASTER_RECORD_SCHEMAS['leagues']}, league_alias string",
    "tournaments": f"{MASTER_RECORD_SCHEMAS['tournaments']}, league_alias string",
    "teams": f"{MASTER_RECORD_SCHEMAS['teams']}, league_alias string, file_pos bigint",
    "players": f"{MASTER_RECORD_SCHEMAS['players']}, league_alias string",
    "team_requests": (
        "request_id bigint, requested_at timestamp, league_alias string, league_region string, "
        "num_players int, year int, player_ids array<bigint>, unavailable_id bigint"
    ),
}
