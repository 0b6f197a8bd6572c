-- uses: round_roster
SELECT DISTINCT league_alias, year, platform_game_id, team_slot, team_id, player_slot, player_id FROM round_roster
