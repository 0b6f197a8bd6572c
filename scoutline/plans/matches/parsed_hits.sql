-- uses: parsed_events
SELECT league_alias, year, platform_game_id, event_pos, round_num, wall_time,
    CASE WHEN json_type(payload, '$.causerId.value') LIKE '%BIGINT'
        THEN try_cast(payload ->> '$.causerId.value' AS INT) END AS causer_slot,
    CASE WHEN json_type(payload, '$.victimId.value') LIKE '%BIGINT'
        THEN try_cast(payload ->> '$.victimId.value' AS INT) END AS victim_slot,
    CASE WHEN json_type(payload, '$.damageDealt') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (payload ->> '$.damageDealt')::DOUBLE END AS exact_damage,
    try_cast(round_even(exact_damage, 0) AS BIGINT) AS damage,
    CASE WHEN json_type(payload, '$.killEvent') = 'BOOLEAN' THEN (payload ->> '$.killEvent') = 'true' END AS kill_event,
    (kill_event IS TRUE)::INT AS is_kill,
    json_exists(payload, '$.killEvent') AS has_kill_key
FROM parsed_events
WHERE event_name = 'damageEvent'
