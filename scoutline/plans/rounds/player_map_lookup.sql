-- uses: player_map_stats, requested_players
SELECT request_id, league_alias, year, map_name, player_id,
    CASE WHEN team_mode = 'A' THEN 'attacking team' ELSE 'defending team' END AS team_role,
    games, damage_dealt, damage_taken, players_killed
FROM requested_players JOIN player_map_stats USING (player_id)
WHERE coalesce(wanted_league = league_alias, true) AND coalesce(wanted_year = year, true)
