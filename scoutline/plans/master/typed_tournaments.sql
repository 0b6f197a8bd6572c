SELECT league_alias,
    CASE WHEN regexp_full_match(league_id, ' *[+-]?[0-9]+ *') THEN try_cast(league_id AS BIGINT) END AS league_id,
    CASE WHEN regexp_full_match(id, ' *[+-]?[0-9]+ *') THEN try_cast(id AS BIGINT) END AS tournament_id,
    name AS tournament_name, status AS tournament_status, time_zone AS tournament_tz
FROM tournaments
