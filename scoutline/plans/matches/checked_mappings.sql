-- Every mapping record with integer ids and slots, and its first fault if it has one.
WITH typed AS (
    SELECT league_alias, file_pos, platform_game_id, received_at,
        platform_game_id IS NULL OR m.esports_game_id IS NULL OR m.tournament_id IS NULL
            OR team_mapping IS NULL OR participant_mapping IS NULL AS incomplete,
        list_transform(
            [[m.esports_game_id, m.tournament_id], map_keys(team_mapping), map_values(team_mapping),
                map_keys(participant_mapping), map_values(participant_mapping)],
            lambda texts: list_transform(texts, lambda t:
                CASE WHEN regexp_full_match(t, ' *[+-]?[0-9]+ *') THEN try_cast(t AS BIGINT) END)) AS numbers
    FROM game_mappings m
), named AS (
    SELECT * EXCLUDE (numbers), numbers[1][1] AS esports_game_id, numbers[1][2] AS tournament_id,
        try_cast(numbers[2] AS INT[]) AS team_slots, numbers[3] AS team_ids,
        try_cast(numbers[4] AS INT[]) AS player_slots, numbers[5] AS player_ids
    FROM typed
)
SELECT *, CASE
    WHEN incomplete THEN 'missing_field'
    WHEN esports_game_id IS NULL OR tournament_id IS NULL THEN 'bad_id'
    WHEN list_count(team_slots || player_slots) < len(team_slots || player_slots) THEN 'bad_slot'
    WHEN list_count(team_ids || player_ids) < len(team_ids || player_ids) THEN 'bad_slot_id'
    WHEN list_unique(team_slots) < len(team_slots) OR list_unique(player_slots) < len(player_slots)
        THEN 'slot_collision'
    END AS fault
FROM named
