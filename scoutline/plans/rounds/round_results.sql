-- uses: round_roster, accepted_logs, parsed_events, first_valid_mappings
WITH sides AS (
    SELECT league_alias, year, platform_game_id, round_num, map_name,
        min(team_id) FILTER (team_mode = 'A') AS attacking_team_id,
        min(team_id) FILTER (team_mode = 'D') AS defending_team_id
    FROM round_roster JOIN accepted_logs USING (league_alias, year, platform_game_id)
    GROUP BY ALL
), verdicts AS (
    SELECT league_alias, year, platform_game_id, round_num,
        CASE WHEN json_type(payload, '$.winningTeam.value') LIKE '%BIGINT'
            THEN team_ids[list_position(team_slots, try_cast(payload ->> '$.winningTeam.value' AS INT))]
            END AS winning_team_id,
        CASE WHEN json_type(payload, '$.cause') = 'VARCHAR' THEN payload ->> '$.cause' END AS cause
    FROM parsed_events JOIN first_valid_mappings USING (league_alias, platform_game_id)
    WHERE event_name = 'roundDecided'
    QUALIFY event_pos = max(event_pos) OVER (PARTITION BY league_alias, year, platform_game_id, round_num)
)
SELECT *, nullif(count(winning_team_id) OVER (
    PARTITION BY league_alias, year, platform_game_id, winning_team_id ORDER BY round_num), 0) AS winner_score
FROM sides LEFT JOIN verdicts USING (league_alias, year, platform_game_id, round_num)
