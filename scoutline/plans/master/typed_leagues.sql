SELECT league_alias,
    CASE WHEN regexp_full_match(league_id, ' *[+-]?[0-9]+ *') THEN try_cast(league_id AS BIGINT) END AS league_id,
    name AS league_name, region AS league_region
FROM leagues
