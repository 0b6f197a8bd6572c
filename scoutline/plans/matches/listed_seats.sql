-- uses: parsed_events
WITH listed_teams AS (
    SELECT league_alias, year, platform_game_id, event_pos, unnest(json_extract(payload, '$.teams[*]')) AS team
    FROM parsed_events
    WHERE event_name = 'configuration'
), listed_players AS (
    SELECT *, unnest(json_extract(team, '$.playersInTeam[*]')) AS player FROM listed_teams
)
SELECT league_alias, year, platform_game_id, event_pos,
    CASE WHEN json_type(team, '$.teamId.value') LIKE '%BIGINT'
        THEN try_cast(team ->> '$.teamId.value' AS INT) END AS team_slot,
    CASE WHEN json_type(player, '$.value') LIKE '%BIGINT'
        THEN try_cast(player ->> '$.value' AS INT) END AS player_slot
FROM listed_players
