-- uses: league_tournaments, dedupe_teams
SELECT * EXCLUDE (records) FROM league_tournaments JOIN dedupe_teams USING (league_alias, league_id)
