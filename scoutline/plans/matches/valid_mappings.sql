-- uses: first_valid_mappings
SELECT league_alias, platform_game_id, file_pos, esports_game_id, tournament_id,
    array_to_string(list_transform(list_sort(m.team_slots),
        lambda s: s || ':' || team_ids[list_position(m.team_slots, s)]), ',') AS team_slots,
    array_to_string(list_transform(list_sort(m.player_slots),
        lambda s: s || ':' || player_ids[list_position(m.player_slots, s)]), ',') AS player_slots
FROM first_valid_mappings m
