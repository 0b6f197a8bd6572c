-- uses: game_quality_gate, configurations
SELECT league_alias, year, platform_game_id, arg_min(map_name, event_pos) AS map_name
FROM game_quality_gate JOIN configurations USING (league_alias, year, platform_game_id)
WHERE status = 'ok'
GROUP BY ALL
