-- uses: distinct_stats
WITH sides AS (
    SELECT league_alias, year, esports_game_id, team_id, sum(players_killed) AS kills, sum(damage_dealt) AS damage
    FROM distinct_stats
    GROUP BY league_alias, year, esports_game_id, team_id
    QUALIFY count(*) OVER (PARTITION BY league_alias, year, esports_game_id) = 2
)
SELECT league_alias, year, esports_game_id, a.team_id AS team_a, b.team_id AS team_b,
    (a.kills - b.kills)::BIGINT AS kills, (a.damage - b.damage)::BIGINT AS damage
FROM sides a JOIN sides b USING (league_alias, year, esports_game_id)
WHERE a.team_id < b.team_id
