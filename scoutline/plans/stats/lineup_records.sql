-- uses: distinct_stats
WITH fielded AS (
    SELECT league_alias, team_id, array_to_string(list_sort(list(DISTINCT player_id)), ',') AS lineup,
        sum(players_killed) AS kills, sum(damage_dealt - damage_taken) AS net
    FROM distinct_stats
    GROUP BY league_alias, year, esports_game_id, team_id
    HAVING count(DISTINCT player_id) = 5
)
SELECT league_alias, lineup, count(DISTINCT team_id) AS teams, count(*) AS games,
    avg(kills) AS kills_per_game, avg(net) AS net_damage_per_game
FROM fielded
GROUP BY ALL
