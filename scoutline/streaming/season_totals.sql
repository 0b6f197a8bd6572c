-- uses: distinct_stats
SELECT league_alias, year, player_id, count(DISTINCT esports_game_id) AS games,
    sum(damage_dealt)::BIGINT AS damage_dealt, sum(damage_taken)::BIGINT AS damage_taken,
    sum(players_killed)::BIGINT AS players_killed, max(esports_game_id) AS last_game_id
FROM distinct_stats
GROUP BY ALL
