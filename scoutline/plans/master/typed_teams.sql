SELECT league_alias,
    CASE WHEN regexp_full_match(home_league_id, ' *[+-]?[0-9]+ *') THEN try_cast(home_league_id AS BIGINT) END
        AS league_id,
    CASE WHEN regexp_full_match(id, ' *[+-]?[0-9]+ *') THEN try_cast(id AS BIGINT) END AS team_id,
    name AS team_name, file_pos
FROM teams
