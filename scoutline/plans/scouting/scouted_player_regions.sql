-- uses: requested_players, served_player_regions
SELECT DISTINCT player_id, league_region FROM requested_players LEFT JOIN served_player_regions USING (player_id)
