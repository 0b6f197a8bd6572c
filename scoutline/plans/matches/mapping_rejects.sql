-- uses: checked_mappings, first_valid_mappings
SELECT league_alias, file_pos, platform_game_id, coalesce(fault, 'repeated') AS reason
FROM checked_mappings ANTI JOIN first_valid_mappings USING (league_alias, file_pos)
