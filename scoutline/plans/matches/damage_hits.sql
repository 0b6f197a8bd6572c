-- uses: parsed_hits, first_valid_mappings
SELECT league_alias, year, platform_game_id, event_pos, round_num,
    player_ids[list_position(player_slots, causer_slot)] AS causer_id,
    player_ids[list_position(player_slots, victim_slot)] AS victim_id,
    damage, is_kill, wall_time
FROM parsed_hits JOIN first_valid_mappings USING (league_alias, platform_game_id)
