-- uses: typed_leagues, typed_tournaments
SELECT * FROM typed_leagues LEFT JOIN typed_tournaments USING (league_alias, league_id)
