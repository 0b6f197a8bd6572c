-- uses: requested_players
SELECT request_id, year, esports_game_id, player_id, damage_dealt, damage_taken, players_killed,
    CASE WHEN team_mode = 'A' THEN 'attacking team' ELSE 'defending team' END AS team_role
FROM requested_players JOIN stored_stats USING (player_id)
WHERE coalesce(wanted_league = league_alias, true)
