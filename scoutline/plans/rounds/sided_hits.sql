-- uses: damage_hits, accepted_logs, round_roster
WITH sides AS (
    SELECT league_alias, year, platform_game_id, round_num, player_id, min(team_mode) AS side
    FROM round_roster
    GROUP BY ALL
)
SELECT *
FROM damage_hits
SEMI JOIN accepted_logs USING (league_alias, year, platform_game_id)
LEFT JOIN (SELECT * RENAME (player_id AS causer_id, side AS causer_side) FROM sides)
    USING (league_alias, year, platform_game_id, round_num, causer_id)
LEFT JOIN (SELECT * RENAME (player_id AS victim_id, side AS victim_side) FROM sides)
    USING (league_alias, year, platform_game_id, round_num, victim_id)
