-- uses: enemy_kills, round_results
SELECT league_alias, year, platform_game_id, round_num, event_pos, causer_id AS killer_id, victim_id,
    causer_side AS killer_side,
    winning_team_id = CASE WHEN causer_side = 'A' THEN attacking_team_id ELSE defending_team_id END AS converted
FROM enemy_kills JOIN round_results USING (league_alias, year, platform_game_id, round_num)
QUALIFY event_pos = min(event_pos) OVER (PARTITION BY league_alias, year, platform_game_id, round_num)
