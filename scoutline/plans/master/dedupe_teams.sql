-- uses: typed_teams
SELECT league_alias, league_id, team_id, first(team_name ORDER BY file_pos) AS team_name, count(*) AS records
FROM typed_teams
GROUP BY ALL
