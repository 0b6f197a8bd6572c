-- uses: first_valid_mappings
SELECT league_alias, year, platform_game_id, esports_game_id, tournament_id, nullif(count(event_pos), 0) AS events
FROM first_valid_mappings LEFT JOIN game_events USING (league_alias, platform_game_id)
GROUP BY ALL
