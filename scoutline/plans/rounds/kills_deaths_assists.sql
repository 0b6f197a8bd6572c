-- uses: round_roster, accepted_logs, enemy_kills, sided_hits
WITH credits AS (
    SELECT league_alias, year, platform_game_id, round_num AS occasion, player_id, 'round' AS credit
    FROM round_roster SEMI JOIN accepted_logs USING (league_alias, year, platform_game_id)
    UNION SELECT league_alias, year, platform_game_id, event_pos, causer_id, 'kill' FROM enemy_kills
    UNION SELECT league_alias, year, platform_game_id, event_pos, victim_id, 'death' FROM enemy_kills
    UNION SELECT league_alias, year, platform_game_id, k.event_pos, h.causer_id, 'assist'
    FROM enemy_kills k JOIN sided_hits h USING (league_alias, year, platform_game_id, round_num, victim_id, causer_side)
    WHERE h.event_pos < k.event_pos AND h.causer_id <> k.causer_id
)
SELECT league_alias, year, player_id,
    count(*) FILTER (credit = 'round') AS rounds, count(*) FILTER (credit = 'kill') AS kills,
    count(*) FILTER (credit = 'death') AS deaths, count(*) FILTER (credit = 'assist') AS assists
FROM credits
GROUP BY ALL
