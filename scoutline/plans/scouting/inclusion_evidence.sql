-- uses: season_percentiles, requested_players
SELECT request_id, season_percentiles.*
FROM requested_players JOIN season_percentiles USING (player_id)
WHERE coalesce(wanted_league = league_alias, true) AND coalesce(wanted_year = year, true)
