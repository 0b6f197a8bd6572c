-- uses: player_map_lookup, lineup_best_maps
SELECT request_id, map_name, league_alias, year, player_id, team_role, games, damage_dealt, damage_taken, players_killed
FROM player_map_lookup JOIN lineup_best_maps USING (request_id, map_name)
WHERE map_rank = 1
