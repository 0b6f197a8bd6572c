-- uses: round_seats, first_valid_mappings
SELECT league_alias, year, platform_game_id, round_num, config_pos,
    team_slot, team_ids[list_position(team_slots, team_slot)] AS team_id, team_mode,
    player_slot, player_ids[list_position(player_slots, player_slot)] AS player_id
FROM round_seats JOIN first_valid_mappings USING (league_alias, platform_game_id)
