-- uses: distinct_stats
WITH form AS (
    SELECT league_alias, year, player_id, count(DISTINCT esports_game_id) AS games,
        sum(players_killed) / games AS kills_per_game, sum(damage_dealt - damage_taken) / games AS net_damage_per_game
    FROM distinct_stats
    GROUP BY league_alias, year, player_id
)
SELECT *, cume_dist() OVER (PARTITION BY league_alias, year ORDER BY kills_per_game) AS kills_percentile,
    cume_dist() OVER (PARTITION BY league_alias, year ORDER BY net_damage_per_game) AS net_percentile
FROM form
