-- uses: league_players
SELECT DISTINCT league_alias, league_region, player_id FROM league_players
