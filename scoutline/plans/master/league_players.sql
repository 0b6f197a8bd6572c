-- uses: league_teams, dedupe_players
SELECT * FROM league_teams JOIN dedupe_players USING (league_alias, team_id)
