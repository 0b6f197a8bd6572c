-- uses: distinct_stats
-- A null league stands for all leagues together.
SELECT league_alias, player_id, count(DISTINCT esports_game_id) AS games,
    sum(players_killed) / games AS kills_per_game, sum(damage_dealt - damage_taken) / games AS net_damage_per_game,
    CASE WHEN sum(CASE WHEN team_mode = 'A' THEN players_killed ELSE -players_killed END) > 0
        THEN 'attacking team' ELSE 'defending team' END AS team_role
FROM distinct_stats
GROUP BY GROUPING SETS ((league_alias, player_id), (player_id))
