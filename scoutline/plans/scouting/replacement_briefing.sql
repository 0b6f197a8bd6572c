-- uses: replacement_search, season_percentiles
WITH vacancies AS (
    SELECT request_id, unavailable_id, league_alias AS wanted_league, year AS wanted_year, CASE
        WHEN NOT EXISTS (FROM stored_stats s
            WHERE s.player_id = r.unavailable_id AND coalesce(s.league_alias = r.league_alias, true))
            THEN 'unknown_player'
        WHEN request_id NOT IN (SELECT request_id FROM replacement_search) THEN 'no_candidate'
        ELSE 'ok' END AS status
    FROM team_requests r
    WHERE unavailable_id IS NOT NULL
), named AS (
    SELECT request_id, 0 AS choice_rank, unavailable_id AS player_id FROM vacancies
    UNION ALL SELECT request_id, choice_rank, player_id FROM replacement_search
), briefed AS (
    SELECT request_id, choice_rank, status, named.player_id, p.* EXCLUDE (player_id)
    FROM named JOIN vacancies USING (request_id)
    LEFT JOIN season_percentiles p ON p.player_id = named.player_id
        AND coalesce(wanted_league = league_alias, true) AND coalesce(wanted_year = year, true)
    QUALIFY row_number() OVER (PARTITION BY request_id, choice_rank ORDER BY year DESC, games DESC, league_alias) = 1
)
SELECT *, kills_per_game - first(kills_per_game) OVER request AS kills_change,
    net_damage_per_game - first(net_damage_per_game) OVER request AS net_change
FROM briefed
WINDOW request AS (PARTITION BY request_id ORDER BY choice_rank)
