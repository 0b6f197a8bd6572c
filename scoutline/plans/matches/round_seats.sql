-- uses: round_configurations, listed_seats
SELECT league_alias, year, platform_game_id, round_num, config_pos, team_slot, player_slot,
    CASE WHEN team_slot = attacker_slot THEN 'A' ELSE 'D' END AS team_mode
FROM round_configurations
JOIN (SELECT * RENAME (event_pos AS config_pos) FROM listed_seats)
    USING (league_alias, year, platform_game_id, config_pos)
