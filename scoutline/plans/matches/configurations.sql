-- uses: parsed_events, listed_seats
SELECT league_alias, year, platform_game_id, event_pos,
    CASE WHEN json_type(payload, '$.spikeMode.currentRound') LIKE '%BIGINT'
        THEN try_cast(payload ->> '$.spikeMode.currentRound' AS INT) END AS config_round,
    CASE WHEN json_type(payload, '$.spikeMode.attackingTeam.value') LIKE '%BIGINT'
        THEN try_cast(payload ->> '$.spikeMode.attackingTeam.value' AS INT) END AS attacker_slot,
    coalesce(seats, 0)::INT AS players,
    CASE WHEN json_type(payload, '$.selectedMap') = 'VARCHAR' THEN payload ->> '$.selectedMap' END AS map_name
FROM parsed_events
LEFT JOIN (SELECT league_alias, year, platform_game_id, event_pos, count(*) AS seats FROM listed_seats GROUP BY ALL)
    USING (league_alias, year, platform_game_id, event_pos)
WHERE event_name = 'configuration'
