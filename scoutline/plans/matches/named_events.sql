-- uses: parsed_events
SELECT league_alias, year, platform_game_id, event_pos, event_name, seq_num FROM parsed_events
