SELECT DISTINCT league_alias, player_id FROM stored_stats
