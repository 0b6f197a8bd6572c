-- uses: damage_ledger, round_roster
SELECT league_alias, year, platform_game_id, round_num, event_pos, team_id, team_mode, player_id,
    damage_dealt, damage_taken, players_killed
FROM damage_ledger JOIN round_roster USING (league_alias, year, platform_game_id, round_num, player_id)
