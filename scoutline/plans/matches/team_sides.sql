-- uses: round_seats
SELECT DISTINCT league_alias, year, platform_game_id, round_num, team_slot, team_mode FROM round_seats
