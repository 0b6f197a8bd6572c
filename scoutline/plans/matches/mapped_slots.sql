-- uses: checked_mappings
SELECT league_alias, file_pos, 'team_slots' AS slot_map, unnest(team_slots) AS slot, unnest(team_ids) AS global_id
FROM checked_mappings WHERE fault IS NULL
UNION ALL
SELECT league_alias, file_pos, 'player_slots', unnest(player_slots), unnest(player_ids)
FROM checked_mappings WHERE fault IS NULL
