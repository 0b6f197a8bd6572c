-- uses: typed_leagues, typed_teams
SELECT *, (SELECT count(DISTINCT team_id) FROM typed_teams t
    WHERE t.league_alias = l.league_alias AND t.league_id = l.league_id) AS teams
FROM typed_leagues l
