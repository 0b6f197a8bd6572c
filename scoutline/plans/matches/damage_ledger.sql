-- uses: damage_hits
SELECT league_alias, year, platform_game_id, round_num, event_pos, causer_id AS player_id,
    coalesce(damage, 0) AS damage_dealt, 0::BIGINT AS damage_taken, is_kill::BIGINT AS players_killed
FROM damage_hits
UNION ALL
SELECT league_alias, year, platform_game_id, round_num, event_pos, victim_id, 0, coalesce(damage, 0), 0
FROM damage_hits
