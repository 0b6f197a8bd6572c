-- uses: parsed_events, first_valid_mappings, ledger_with_sides
WITH counted AS (
    SELECT league_alias, year, platform_game_id, count(*) AS raw_events,
        count(*) FILTER (event_name NOT IN ('snapshot', 'observerTarget')) AS kept_events
    FROM parsed_events SEMI JOIN first_valid_mappings USING (league_alias, platform_game_id)
    GROUP BY ALL
), joined AS (
    SELECT league_alias, year, platform_game_id, count(*) AS pairs,
        count(DISTINCT (team_id, team_mode, player_id)) AS sides
    FROM ledger_with_sides
    GROUP BY ALL
)
SELECT counted.*, coalesce(pairs, 0) AS joined_rows, coalesce(sides, 0) AS summary_rows
FROM counted LEFT JOIN joined USING (league_alias, year, platform_game_id)
