-- uses: round_player_damage, accepted_logs
SELECT league_alias, year, map_name, player_id, team_mode, count(DISTINCT platform_game_id) AS games,
    sum(damage_dealt)::BIGINT AS damage_dealt, sum(damage_taken)::BIGINT AS damage_taken,
    sum(players_killed)::BIGINT AS players_killed
FROM round_player_damage JOIN accepted_logs USING (league_alias, year, platform_game_id)
GROUP BY ALL
