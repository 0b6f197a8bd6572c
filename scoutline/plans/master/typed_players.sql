SELECT league_alias,
    CASE WHEN regexp_full_match(id, ' *[+-]?[0-9]+ *') THEN try_cast(id AS BIGINT) END AS player_id,
    CASE WHEN regexp_full_match(home_team_id, ' *[+-]?[0-9]+ *') THEN try_cast(home_team_id AS BIGINT) END AS team_id,
    handle AS player_handle, first_name || ' ' || last_name AS player_name,
    status IS NOT DISTINCT FROM 'active' AS player_is_active
FROM players
