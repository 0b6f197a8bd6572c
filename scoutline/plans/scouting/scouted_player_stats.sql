-- uses: requested_players
SELECT year, esports_game_id, player_id, damage_dealt, damage_taken, players_killed,
    CASE WHEN team_mode = 'A' THEN 'attacking team' ELSE 'defending team' END AS team_role
FROM stored_stats s
SEMI JOIN requested_players r ON r.player_id = s.player_id AND coalesce(r.wanted_league = s.league_alias, true)
