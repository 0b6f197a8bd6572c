-- uses: checked_mappings
SELECT league_alias, file_pos, esports_game_id, tournament_id FROM checked_mappings
