-- uses: first_valid_mappings, parsed_events, parsed_hits, configurations, round_configurations
-- uses: round_roster, game_row_counts
WITH findings AS (
    SELECT league_alias, year, platform_game_id, 'malformed' AS finding FROM parsed_events
    WHERE event_name IS NULL
        OR (event_name NOT IN ('snapshot', 'observerTarget') AND (seq_num IS NULL OR json_type(payload) <> 'OBJECT'))
    UNION SELECT league_alias, year, platform_game_id, 'malformed' FROM configurations WHERE config_round IS NULL
    UNION SELECT league_alias, year, platform_game_id, 'malformed' FROM round_configurations WHERE attacker_slot IS NULL
    UNION SELECT league_alias, year, platform_game_id, CASE
        WHEN team_slot IS NULL OR player_slot IS NULL THEN 'malformed'
        WHEN team_id IS NULL OR player_id IS NULL THEN 'unmapped'
        ELSE 'seat' END
    FROM round_roster
    UNION SELECT league_alias, year, platform_game_id, CASE
        WHEN round_num IS NULL OR victim_slot IS NULL OR damage IS NULL OR NOT has_kill_key THEN 'malformed'
        WHEN NOT list_contains(player_slots, victim_slot) OR NOT list_contains(player_slots, causer_slot)
            THEN 'unmapped'
        WHEN causer_slot IS NULL THEN 'no causer'
        ELSE 'hit' END
    FROM parsed_hits JOIN first_valid_mappings USING (league_alias, platform_game_id)
), found AS (
    SELECT league_alias, year, platform_game_id, list(finding) AS findings FROM findings GROUP BY ALL
)
SELECT league_alias, year, platform_game_id, CASE
    WHEN year IS NULL THEN 'missing_file'
    WHEN 'malformed' IN findings THEN 'malformed_log'
    WHEN 'unmapped' IN findings THEN 'unmapped_slot'
    WHEN 'no causer' IN findings THEN 'missing_causer'
    WHEN list_has_all(findings, ['seat', 'hit']) IS NOT TRUE THEN 'empty_side'
    WHEN summary_rows <> 20 THEN 'bad_row_count'
    ELSE 'ok' END AS status
FROM first_valid_mappings
LEFT JOIN game_row_counts USING (league_alias, platform_game_id)
LEFT JOIN found USING (league_alias, year, platform_game_id)
