-- uses: league_tournaments
SELECT *, (SELECT count(DISTINCT esports_game_id) FROM stored_stats s
    WHERE s.league_alias = t.league_alias AND s.tournament_id = t.tournament_id) AS games
FROM league_tournaments t
