-- uses: ranked_candidates
WITH counted AS (
    SELECT request_id, league_alias, count(player_id) AS found,
        string_agg(player_id, ',' ORDER BY team_rank) FILTER (team_rank <= 5) AS best
    FROM team_requests LEFT JOIN ranked_candidates USING (request_id)
    GROUP BY ALL
)
SELECT request_id,
    CASE WHEN league_alias IS NOT NULL AND league_alias NOT IN (SELECT league_alias FROM stored_stats)
        THEN 'unknown_league' WHEN found < 5 THEN 'too_few' ELSE 'ok' END AS status,
    found AS candidates, CASE WHEN found >= 5 THEN best END AS team
FROM counted
