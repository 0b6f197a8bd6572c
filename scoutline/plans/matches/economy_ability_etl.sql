-- uses: round_roster, accepted_logs, parsed_events, first_valid_mappings
WITH sides AS (
    SELECT league_alias, year, platform_game_id, round_num, player_id, min(team_mode) AS team_mode
    FROM round_roster SEMI JOIN accepted_logs USING (league_alias, year, platform_game_id)
    GROUP BY ALL
), actions AS (
    SELECT league_alias, year, platform_game_id, round_num, event_name,
        CASE WHEN json_type(payload, '$.playerId.value') LIKE '%BIGINT'
            THEN player_ids[list_position(player_slots, try_cast(payload ->> '$.playerId.value' AS INT))]
            END AS player_id,
        CASE WHEN json_type(payload, '$.cost') LIKE '%BIGINT'
                OR (json_type(payload, '$.cost') = 'VARCHAR' AND regexp_full_match(payload ->> '$.cost', '[0-9]+'))
            THEN try_cast(payload ->> '$.cost' AS INT) END AS cost,
        CASE WHEN json_type(payload, '$.ability') = 'VARCHAR' THEN payload ->> '$.ability' END AS ability
    FROM parsed_events JOIN first_valid_mappings USING (league_alias, platform_game_id)
    WHERE event_name IN ('itemBought', 'abilityUsed')
    QUALIFY row_number() OVER (
        PARTITION BY league_alias, year, platform_game_id, event_name, seq_num ORDER BY event_pos) = 1
), placed AS (
    FROM sides LEFT JOIN actions USING (league_alias, year, platform_game_id, round_num, player_id)
), favourites AS (
    SELECT league_alias, year, platform_game_id, player_id, team_mode, ability AS top_ability
    FROM placed
    WHERE event_name = 'abilityUsed' AND ability IS NOT NULL
    GROUP BY league_alias, year, platform_game_id, player_id, team_mode, ability
    QUALIFY row_number() OVER (
        PARTITION BY league_alias, year, platform_game_id, player_id, team_mode ORDER BY count(*) DESC, ability) = 1
)
SELECT league_alias, year, platform_game_id, player_id, team_mode, count(DISTINCT round_num) AS rounds,
    count(*) FILTER (event_name = 'itemBought') AS purchases,
    coalesce(sum(cost) FILTER (event_name = 'itemBought'), 0)::BIGINT AS spent,
    count(*) FILTER (event_name = 'itemBought' AND cost IS NULL) AS unpriced,
    count(*) FILTER (event_name = 'abilityUsed') AS ability_uses,
    top_ability
FROM placed LEFT JOIN favourites USING (league_alias, year, platform_game_id, player_id, team_mode)
GROUP BY ALL
