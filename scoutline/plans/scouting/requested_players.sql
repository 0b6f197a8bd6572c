SELECT request_id, league_alias AS wanted_league, year AS wanted_year, unnest(list_distinct(player_ids)) AS player_id
FROM team_requests
