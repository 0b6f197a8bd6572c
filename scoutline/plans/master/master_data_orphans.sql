-- uses: typed_leagues, typed_tournaments, typed_teams, typed_players
WITH children AS (
    SELECT league_alias, 'tournament' AS entity, tournament_id AS record_id, league_id AS parent_id
    FROM typed_tournaments
    UNION ALL SELECT league_alias, 'team', team_id, league_id FROM typed_teams
    UNION ALL SELECT league_alias, 'player', player_id, team_id FROM typed_players
), parents AS (
    SELECT league_alias, unnest(['tournament', 'team']) AS entity, league_id AS parent_id FROM typed_leagues
    UNION SELECT league_alias, 'player', team_id FROM typed_teams
), checked AS (
    SELECT *, CASE
        WHEN record_id IS NULL THEN 'no_id'
        WHEN parent_id IS NULL THEN 'no_parent'
        WHEN NOT EXISTS (FROM parents p WHERE p.entity = c.entity AND p.parent_id = c.parent_id) THEN 'unknown_parent'
        WHEN NOT EXISTS (FROM parents p
            WHERE p.entity = c.entity AND p.parent_id = c.parent_id AND p.league_alias = c.league_alias)
            THEN 'other_folder'
        END AS problem
    FROM children c
)
SELECT *, count(*) AS records FROM checked WHERE problem IS NOT NULL GROUP BY ALL
