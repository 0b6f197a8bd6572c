-- uses: distinct_stats, served_player_regions
WITH placed AS (
    SELECT 'region' AS level, * FROM distinct_stats
    LEFT JOIN (FROM served_player_regions WHERE league_region IS NOT NULL) USING (player_id)
    UNION ALL BY NAME SELECT 'season' AS level, * FROM distinct_stats
    UNION ALL BY NAME SELECT 'league' AS level, * EXCLUDE (year) FROM distinct_stats
    UNION ALL BY NAME SELECT 'all' AS level, * EXCLUDE (league_alias, year) FROM distinct_stats
)
SELECT level, league_alias, year, league_region,
    count(DISTINCT player_id) AS players, count(DISTINCT esports_game_id) AS games,
    sum(damage_dealt)::BIGINT AS damage_dealt, sum(damage_taken)::BIGINT AS damage_taken,
    sum(players_killed)::BIGINT AS players_killed
FROM placed
GROUP BY ALL
