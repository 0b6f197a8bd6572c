-- uses: sided_hits
SELECT league_alias, causer_id AS player_id,
    CASE WHEN causer_side IS NULL THEN 'uncounted'
        WHEN causer_id = victim_id THEN 'self'
        WHEN victim_side IS NULL THEN 'unknown'
        WHEN causer_side = victim_side THEN 'teammate'
        ELSE 'enemy' END AS target,
    count(*) AS hits, sum(damage)::BIGINT AS damage, sum(is_kill)::BIGINT AS kills
FROM sided_hits
GROUP BY ALL
