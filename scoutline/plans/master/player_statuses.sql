SELECT league_alias, status, status IS NOT DISTINCT FROM 'active' AS player_is_active, count(*) AS records
FROM players
GROUP BY ALL
