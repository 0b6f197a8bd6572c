-- uses: sided_hits
SELECT * FROM sided_hits
WHERE is_kill = 1 AND causer_side <> victim_side
QUALIFY event_pos = min(event_pos) OVER (PARTITION BY league_alias, year, platform_game_id, round_num, victim_id)
