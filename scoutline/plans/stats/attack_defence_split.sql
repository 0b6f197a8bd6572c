-- uses: distinct_stats
SELECT league_alias, year, player_id,
    count(DISTINCT esports_game_id) FILTER (team_mode = 'A') AS attack_games,
    sum(players_killed) FILTER (team_mode = 'A') / attack_games AS attack_kills,
    sum(damage_dealt) FILTER (team_mode = 'A') / attack_games AS attack_dealt,
    sum(damage_taken) FILTER (team_mode = 'A') / attack_games AS attack_taken,
    count(DISTINCT esports_game_id) FILTER (team_mode <> 'A') AS defence_games,
    sum(players_killed) FILTER (team_mode <> 'A') / defence_games AS defence_kills,
    sum(damage_dealt) FILTER (team_mode <> 'A') / defence_games AS defence_dealt,
    sum(damage_taken) FILTER (team_mode <> 'A') / defence_games AS defence_taken,
    coalesce(sum(players_killed) FILTER (team_mode = 'A'), 0) / nullif(sum(players_killed), 0) AS attack_kill_share
FROM distinct_stats
GROUP BY league_alias, year, player_id
