-- uses: parsed_hits
SELECT league_alias, year, platform_game_id, event_pos, round_num, causer_slot, victim_slot, damage, is_kill
FROM parsed_hits
