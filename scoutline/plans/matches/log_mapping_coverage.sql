-- uses: first_valid_mappings
WITH logs AS (
    SELECT league_alias, year, platform_game_id, bool_or(fed) AS in_events, bool_or(NOT fed) AS in_files
    FROM (
        SELECT league_alias, year, platform_game_id, true AS fed FROM game_events
        UNION SELECT league_alias, year, platform_game_id, false FROM game_files)
    GROUP BY ALL
)
SELECT l.*, CASE
    WHEN v.esports_game_id IS NOT NULL THEN 'matched'
    WHEN EXISTS (FROM game_mappings m WHERE m.platform_game_id = l.platform_game_id AND m.league_alias = l.league_alias)
        THEN 'invalid_mapping'
    WHEN EXISTS (FROM game_mappings m WHERE m.platform_game_id = l.platform_game_id) THEN 'other_league'
    ELSE 'unmapped' END AS state,
    v.esports_game_id
FROM logs l LEFT JOIN first_valid_mappings v USING (league_alias, platform_game_id)
UNION ALL
SELECT league_alias, NULL, platform_game_id, false, false, 'no_log', esports_game_id
FROM first_valid_mappings ANTI JOIN logs USING (league_alias, platform_game_id)
